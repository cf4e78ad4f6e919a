"""Decoding of the ``tx`` text of history items.

The downloader stored each transaction record as text, mostly in Python-literal
syntax (single quotes, ``None``, ``True``) and partly as JSON.  Decoding stays in
the JVM: the text is split into string literals and bare runs with one regular
expression, the Python constants in bare runs become their JSON spelling, and
``from_json`` reads the result.  Text whose quotes do not balance, that is not a
single ``{...}`` record, or that the JSON reader rejects is unreadable.

Most records are a plain list of fields, alike in both spellings.  One regular
expression checks such a text to its end and picks the fields, which is faster;
only other text takes the way above.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import addresses

# One token per match: a single-quoted literal, a double-quoted literal, or a run
# of characters outside quotes.  Possessive loops keep the matcher iterative, so
# very long parameter lists do not exhaust the stack.
TOKEN_PATTERN = r"""'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^'"]++"""

# Text in braces that consists of such tokens to its end, so that every quote is closed.
IN_BRACES = rf"\A\{{(?:{TOKEN_PATTERN})*+(?<=\}})\z"

# Python constants and their JSON spelling.
PY_CONSTANTS = ((r"\bNone\b", "null"), (r"\bTrue\b", "true"), (r"\bFalse\b", "false"))

# Other Python spellings in bare runs and how JSON has them: tuples, a comma after the last
# element, numbers with grouped digits or without digits on one side of the point.
PY_SPELLINGS = (
    (r"\(", "["),
    (r"\)", "]"),
    (r"(?<![\[{,]\s{0,9}),(\s*[}\]])", "$1"),
    (r"(?<=\d)_(?=\d)", ""),
    (r"(?<![\w.])\.(?=\d)", "0."),
    (r"(?<=\d)\.(?!\d)", ".0"),
)
# Only text that has one of them, in or outside quotes, is searched for all.
# Each trace is looked for around its rarest character, as most texts have none.
PY_TRACES = r"[(,_.](?:(?<=\()|(?<=,)\s*[}\]]|(?<=\d_)\d|(?<=[^\w.]\.)\d|(?<=\d\.)(?!\d))"

# An escape that no further backslash precedes; the first group holds pairs of backslashes before it.
ESCAPE = r"(?<!\\)((?:\\\\)*)\\"

# What plain records consist of: text without quotes or escapes, numbers, constants and lists
# of text and whole numbers, which JSON spells the same but for the quotes.
PLAIN_TEXT = r"""'[^'"\\]*+'|"[^'"\\]*+\""""
PLAIN_NUMBER = r"-?(?:0|[1-9]\d{0,17}+)(?:\.\d{1,40}+)?(?:[eE][-+]?\d{1,2}+)?"
PLAIN_ITEM = r"""(?:'[^'",\\\x00-\x1f]*+'|"[^'",\\\x00-\x1f]*+"|0|[1-9]\d{0,17}+)"""
PLAIN_LIST = rf"\[(?:{PLAIN_ITEM}(?:, (?!\])|(?=\])))*+\]"
PLAIN_FIELD = (
    rf"""['"](?:(?<=')from_addr'|(?<=")from_addr"): ({PLAIN_TEXT})"""
    rf"""|['"](?:(?<=')name'|(?<=")name"): ({PLAIN_TEXT})"""
    rf"""|['"](?:(?<=')params'|(?<=")params"): ({PLAIN_LIST})"""
    rf"""|(?!.(?:from_addr|name|params)['"])(?:'\w++'|"\w++"): (?:{PLAIN_TEXT}|{PLAIN_NUMBER}|{PLAIN_LIST}|None|True|False|null|true|false)"""
)
PLAIN_RECORD = rf"\A\{{(?:(?:{PLAIN_FIELD})(?:, (?!\}})|(?=\}})))++\}}\z"
# Stands before each field picked from a plain record.
MARK = "\x01"

# Fields read from the record; params holds a recipient first for relays and bridges.
TX_SCHEMA = T.StructType(
    [
        T.StructField("from_addr", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("params", T.StringType()),
    ]
)

_JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
    "mode": "PERMISSIVE",
}


def _to_json(tokens: Column, spellings) -> Column:
    """The text of ``tokens`` with ``spellings`` replaced outside quotes."""

    def bare_to_json(token: Column) -> Column:
        fixed = token
        for spelling, json_spelling in spellings:
            fixed = F.regexp_replace(fixed, spelling, json_spelling)
        quoted = token.startswith("'") | token.startswith('"')
        return F.when(quoted, token).otherwise(fixed)

    return F.array_join(F.transform(tokens, bare_to_json), "")


def _json_escapes(text: Column) -> Column:
    """Python's \\xNN and \\UNNNNNNNN as JSON has them; characters beyond \\uFFFF stand for themselves."""
    text = F.regexp_replace(text, ESCAPE + r"x([0-9a-fA-F]{2})", r"$1\\u00$2")
    short = F.regexp_replace(text, ESCAPE + r"U0000([0-9a-fA-F]{4})", r"$1\\u$2")
    codes = F.array_distinct(F.regexp_extract_all(short, F.lit(ESCAPE + r"U(00(?:0[1-9a-fA-F]|10)[0-9a-fA-F]{4})"), F.lit(2)))
    character = lambda code: F.decode(F.unhex(code), "UTF-32")
    long = F.aggregate(codes, short, lambda t, code: F.regexp_replace(t, F.concat(F.lit(ESCAPE + "U"), code), F.concat(F.lit("$1"), character(code))))
    return F.when(text.contains(r"\U"), long).otherwise(text)


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def decode(tx: Column) -> Column:
    """Struct ``<ok, from_addr, name, params>`` for a ``tx`` text column; ``params`` is JSON text.

    ``ok`` is false only for non-null text that is not one complete record; the
    other fields are null then.  Null text gives ``ok`` true and null fields.
    """
    picked = F.regexp_replace(tx, PLAIN_RECORD, "".join(f"{MARK}${i + 1}" for i in range(len(TX_SCHEMA))))

    def fields(parts: Column) -> Column:
        from_addr, name, params = (F.when(F.get(parts, i + 1) != "", F.get(parts, i + 1)) for i in range(len(TX_SCHEMA)))
        plain = F.struct(
            F.lit(True).alias("ok"),
            F.btrim(from_addr, F.lit("'\"")).alias("from_addr"),
            F.btrim(name, F.lit("'\"")).alias("name"),
            F.replace(F.translate(params, "'", '"'), F.lit(", "), F.lit(",")).alias("params"),
        )
        return F.when(F.size(parts) == len(TX_SCHEMA) + 1, plain).otherwise(_decode_any(tx))

    return _once(F.split(F.when(~tx.contains(MARK), picked), MARK), fields)


def _decode_any(tx: Column) -> Column:
    """As :func:`decode`, for every spelling of a record."""
    tokens = F.regexp_extract_all(tx, F.lit(TOKEN_PATTERN), 0)
    as_json = (
        F.when(tx.rlike(PY_TRACES), _to_json(tokens, PY_CONSTANTS + PY_SPELLINGS))
        .when(tx.contains("None") | tx.contains("True") | tx.contains("False"), _to_json(tokens, PY_CONSTANTS))
        .otherwise(tx)
    )
    as_json = _once(as_json, lambda text: F.when(text.contains("\\"), _json_escapes(text)).otherwise(text))
    whole = F.btrim(tx, F.lit(" \t\n\r\x0b\x0c")).rlike(IN_BRACES)
    # as a list, so that anything after the record makes the text unreadable
    records = F.from_json(F.when(whole, F.concat(F.lit("["), as_json, F.lit("]"))), T.ArrayType(TX_SCHEMA), _JSON_OPTIONS)

    def fields(found: Column) -> Column:
        record = F.when(F.size(found) == 1, F.get(found, 0))
        return F.struct(
            (tx.isNull() | record.isNotNull()).alias("ok"), *[record[f].alias(f) for f in TX_SCHEMA.fieldNames()]
        )

    return _once(records, fields)


def is_flat_record(tx: Column) -> Column:
    """True for text that the JSON reader takes as it is, as one record without nested ones or escapes.

    Such text is readable; any other text may be.  Costs a fraction of :func:`decode`.
    """
    # the only closing brace stands at the end, so nothing can follow the record
    flat = tx.startswith("{") & (F.locate("}", tx) == F.length(tx)) & ~tx.contains("\\")
    records = F.from_json(F.when(flat, F.concat(F.lit("["), tx, F.lit("]"))), "array<struct<name string>>", _JSON_OPTIONS)
    return F.get(records, 0).isNotNull()


def wallet_of(decoded: Column) -> Column:
    """Sender wallet: ``from_addr`` normalised, null when missing or malformed."""
    return addresses.clean(decoded["from_addr"])


def action_of(tx: Column, decoded: Column) -> Column:
    """Action name as written; ``blank`` when missing or empty; null when tx is null or unreadable."""
    name = decoded["name"]
    return F.when(
        tx.isNotNull() & decoded["ok"],
        F.when(name.isNull() | (name == ""), F.lit("blank")).otherwise(name),
    )


def recipient_of(decoded: Column) -> Column:
    """First element of ``params`` as a normalised address, or null."""
    return addresses.clean(F.get(F.from_json(decoded["params"], "array<string>"), 0))
