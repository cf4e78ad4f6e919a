"""walletsieve: wallet attribution and screening on Spark.

Automation tools that run many wallets for one operator hard-code their
author's referral address, so the transaction history of that address lists
the tool's users.  This package turns such histories, a protocol blacklist, a
transaction snapshot and scraped balances and labels into per-wallet profiles,
shortlists and supporting statistics, all as DataFrame jobs.

Layout:
    functions/  column expressions (address normalisation, transaction decoding)
    sources/    table schemas, CSV part files, history pages, the paged download
    operators/  DataFrame -> DataFrame operators
    plans/      jobs over a folder of input tables that write and return results
    streaming/  Structured Streaming versions of the loading and counting jobs
"""

__version__ = "0.1.0"
