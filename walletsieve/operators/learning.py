"""Models learned from the screening tables with Spark ML.

* Risk score: a logistic regression over profile features and each wallet's first
  funding learns which wallets resemble blacklisted ones and scores every candidate (active, unlisted)
  wallet.  Classes are weighted by their inverse frequency, since listed
  wallets are rare.  Wallets fall into two halves, and each half is scored by the
  model of the other, so no wallet is scored by a model that learnt from it.
* Action type: a naive Bayes model over the words in reviewed action
  names classifies unseen names as mint-type, swap-type or other, to propose
  additions to the allowed-action list.

Both train and score on executors; nothing but the fitted coefficients reaches
the driver.
"""

import functools

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import addresses
from ..plans.workspace import stored
from .history import wallet_items
from .screening import ALLOWED_ACTIONS, OPTIONAL_ACTIONS

FEATURES = ["log_interactions", "n_actions", "n_projects", "log_transactions", "log_balance", "has_balance",
            "has_label", "allowed", "optional_only"]
FUNDER_KINDS = ["exchange", "bridge", "contract", "wallet"]
#: Numbers that describe how a wallet was first funded and its rhythm.
FUNDING = ["amount_usd", "first_use_s", "median_gap_s"]
FUNDING_FEATURES = [f"from_{kind}" for kind in FUNDER_KINDS] + [f"{x}{c}" for c in FUNDING for x in ("log_", "has_")]
FOLDS = 2


def profile_features(profile: DataFrame) -> DataFrame:
    allowed = F.arrays_overlap("actions", F.array(*[F.lit(a) for a in ALLOWED_ACTIONS]))
    optional = F.arrays_overlap("actions", F.array(*[F.lit(a) for a in OPTIONAL_ACTIONS]))
    bal = F.col("balance").cast("double")
    return profile.select(
        "wallet",
        "transactions",
        (F.col("blacklist") == "listed").cast("double").alias("label"),
        F.log1p(F.col("interactions").cast("double")).alias("log_interactions"),
        F.size("actions").cast("double").alias("n_actions"),
        F.size("projects").cast("double").alias("n_projects"),
        F.log1p(F.col("transactions").cast("double")).alias("log_transactions"),
        F.log1p(F.greatest(F.coalesce(bal, F.lit(0.0)), F.lit(0.0))).alias("log_balance"),
        bal.isNotNull().cast("double").alias("has_balance"),
        F.col("label").isNotNull().cast("double").alias("has_label"),
        allowed.cast("double").alias("allowed"),
        (optional & ~allowed).cast("double").alias("optional_only"),
    )


def funding_features(funding: DataFrame) -> DataFrame:
    """One row of ``FUNDING_FEATURES`` for each valid wallet; of several rows the earliest counts."""
    first = F.min_by(F.struct("funder_kind", *[F.col(c).cast("double").alias(c) for c in FUNDING]), F.struct("funded_at", "funder")).alias("first")
    rows = funding.select(addresses.clean("wallet").alias("wallet"), "funder_kind", "funder", "funded_at", *FUNDING).where("wallet is not null").groupBy("wallet").agg(first)
    kinds = [F.coalesce(F.col("first.funder_kind") == kind, F.lit(False)).cast("double").alias(f"from_{kind}") for kind in FUNDER_KINDS]
    known = lambda c: F.when(~F.isnan(f"first.{c}") & (F.col(f"first.{c}") >= 0), F.col(f"first.{c}"))
    numbers = [x for c in FUNDING for x in (F.log1p(F.coalesce(known(c), F.lit(0.0))).alias(f"log_{c}"), known(c).isNotNull().cast("double").alias(f"has_{c}"))]
    return rows.select("wallet", *kinds, *numbers)


def fit_risk_model(features: DataFrame):
    counts = {r.label: r["count"] for r in features.groupBy("label").count().collect()}
    total = sum(counts.values())
    weights = F.create_map(*[x for k, v in counts.items() for x in (F.lit(k), F.lit(total / (2.0 * v)))])
    train = features.withColumn("w", weights[F.col("label")])
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=[c for c in FEATURES + FUNDING_FEATURES if c in features.columns], outputCol="features"),
            LogisticRegression(labelCol="label", weightCol="w", regParam=0.01, maxIter=50),
        ]
    )
    return model.fit(train)


def held_out_risk(profile: DataFrame, funding: DataFrame | None = None) -> DataFrame:
    """``wallet, transactions, label, risk`` for every wallet, scored by a model that has not seen it.

    ``label`` is 1 for listed wallets.  ``risk`` is null where no other wallet was there to learn from.
    """
    fold = F.pmod(F.xxhash64("wallet"), F.lit(FOLDS))
    features = profile_features(profile)
    if funding is not None:
        features = features.join(funding_features(funding), "wallet", "left").fillna(0.0, FUNDING_FEATURES)
    features = stored(features.withColumn("fold", fold), "wallet_risk")
    scored = []
    for i in range(FOLDS):
        others, own = features.where(F.col("fold") != i), features.where(F.col("fold") == i)
        if others.isEmpty():
            risk = own.withColumn("risk", F.lit(None).cast("double"))
        else:
            risk = fit_risk_model(others).transform(own).withColumn("risk", vector_to_array("probability")[1])
        scored.append(risk.select("wallet", "transactions", "label", "risk"))
    return functools.reduce(DataFrame.unionByName, scored)


def risk_scores(profile: DataFrame, funding: DataFrame | None = None) -> DataFrame:
    """``wallet, risk`` for every candidate wallet: probability of resembling a listed wallet."""
    return held_out_risk(profile, funding).where((F.col("label") == 0.0) & (F.col("transactions") > 0)).select("wallet", "risk")


def review_labels(review: DataFrame) -> DataFrame:
    """Reviewed actions with their type from the review note: mint, swap or other."""
    note = F.lower(F.coalesce("note", F.lit("")))
    kind = F.when(note.contains("mint-type"), "mint").when(note.contains("swap-type"), "swap").otherwise("other")
    return review.select("action", kind.alias("action_type"))


def action_words(action: str = "action") -> F.Column:
    """The words of an action name in lower case: names join them by capitals, underscores or digits."""
    apart = F.regexp_replace(F.col(action), r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Za-z])(?=[0-9])|[^A-Za-z0-9]+", " ")
    return F.split(F.trim(F.lower(apart)), " +")


def propose_types(actions: DataFrame, labelled: DataFrame) -> DataFrame:
    """``action, action_type, probability`` for ``actions``, learnt from the ``action, action_type`` rows in ``labelled``."""
    indexer = StringIndexer(inputCol="action_type", outputCol="label").fit(labelled)
    words = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 14, binary=True)
    model = Pipeline(stages=[words, NaiveBayes(smoothing=0.5)]).fit(indexer.transform(labelled.withColumn("words", action_words())))
    scored = model.transform(actions.select("action", action_words().alias("words")))
    types = F.array(*[F.lit(x) for x in indexer.labelsArray[0]])
    best = F.array_position(vector_to_array("probability"), F.array_max(vector_to_array("probability")))
    return scored.select(
        "action",
        F.element_at(types, best.cast("int")).alias("action_type"),
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def classify_actions(items: DataFrame, review: DataFrame, types: DataFrame | None = None) -> DataFrame:
    """Type of every history action that was not reviewed; ``types`` holds names that were reviewed for their type alone."""
    labelled = review_labels(review)
    if types is not None:
        typed = types.select("action", "action_type")
        labelled = typed.unionByName(labelled.join(typed, "action", "left_anti"))
    unseen = wallet_items(items).select("action").distinct().join(labelled.select("action"), "action", "left_anti")
    return propose_types(unseen, labelled)
