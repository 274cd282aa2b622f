"""Learned helpers: sector proposals for components and amount anomaly flags.

Both are fit and applied with distributed Spark operations only.

**Sector imputation.**  A multinomial naive Bayes classifier (Spark ML) on
the words of the grant's project title, project description and measure
title, hashed to a fixed number of features.  Its classes are activity
codes: a component stored with several codes in one value is an example of
each.  So its size is codes x features, bounded by the code list and not by
how many combinations of codes the data holds; training is one aggregation
per class and scoring is a per-row product with the model.
``evaluate_sector_model`` measures held-out accuracy against always
proposing the most common sector, and ``sector_imputation`` keeps the
classifier only when it wins; otherwise it proposes that sector.

**Amount anomalies.**  For every instrument the log10 nominal amount is
compared with the median and the median absolute deviation of its context
(measure, instrument type, year), both from mergeable quantile sketches.
A context with too few instruments backs off to (instrument type, year),
then to the instrument type, then to all instruments.  An instrument is
flagged when its robust z-score exceeds a threshold, when its amount is zero
or negative, or when its aid element exceeds its nominal amount.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantlake.functions.cleansing import normalize_sector
from grantlake.functions.text import WORD_PATTERN, search_form
from grantlake.operators.linkage import COMPONENT_GRANT_KEY, GRANT_KEY, all_not_null
from grantlake.session import cut_lineage

# ---------------------------------------------------------------------------
# Sector imputation
# ---------------------------------------------------------------------------

TEXT_FEATURES = 1 << 13
# Between the codes of a component stored with several.
CODE_SEPARATOR = ";"


def component_texts(aiuti: DataFrame, componenti: DataFrame) -> DataFrame:
    """Components with their grant's project and measure text (empty when the grant is missing)."""
    text = F.concat_ws(" ", "TITOLO_PROGETTO", "DESCRIZIONE_PROGETTO", "TITOLO_MISURA")
    grant_text = (
        aiuti.where(all_not_null(GRANT_KEY))
        .groupBy(*GRANT_KEY)
        .agg(F.min(search_form(text)).alias("text"))
    )
    comps = componenti.withColumn("sector", normalize_sector(F.col("SETTORE_ATTIVITA")))
    joined = comps.join(
        grant_text,
        (comps["CAR_AIUTO"] == grant_text["CAR"])
        & (comps["COR_AIUTO"] == grant_text["COR"])
        & (comps["ANNO"] == grant_text["ANNO"]),
        "left",
    )
    return joined.select(
        *[comps[c] for c in comps.columns], F.coalesce(grant_text["text"], F.lit("")).alias("text")
    )


def sector_pipeline(features: int = TEXT_FEATURES) -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="sector", outputCol="label", handleInvalid="skip"),
            RegexTokenizer(inputCol="text", outputCol="words", pattern=WORD_PATTERN, gaps=False, toLowercase=False),
            HashingTF(inputCol="words", outputCol="features", numFeatures=features),
            NaiveBayes(featuresCol="features", labelCol="label", smoothing=1.0, modelType="multinomial"),
        ]
    )


def sector_examples(labelled: DataFrame) -> DataFrame:
    """``labelled`` with one row for each different code of its ``sector`` (``A.01.10;C.25.62`` holds two)."""
    codes = F.array_distinct(F.transform(F.split("sector", CODE_SEPARATOR), lambda code: F.trim(code)))
    return labelled.withColumn("sector", F.explode(F.array_remove(codes, "")))


def fit_sector_model(labelled: DataFrame, features: int = TEXT_FEATURES) -> PipelineModel:
    """The classifier learned from every code of every labelled component."""
    return sector_pipeline(features).fit(sector_examples(labelled))


def propose_sectors(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``proposed_sector`` and ``confidence`` (the class probability) to ``rows``."""
    labels = model.stages[0].labels
    # Score with the text stages and the classifier; the label indexer only serves training.
    scorer = PipelineModel(stages=model.stages[1:])
    scored = scorer.transform(rows)
    to_code = IndexToString(inputCol="prediction", outputCol="proposed_sector", labels=labels)
    out = to_code.transform(scored)
    return out.withColumn("confidence", F.array_max(vector_to_array(F.col("probability"))))


def sector_imputation(aiuti: DataFrame, componenti: DataFrame) -> DataFrame:
    """For each component without a sector, a proposed sector code and its probability.

    The classifier is kept only if it beats, on held-out components, always
    proposing the most common sector; otherwise that most common sector is
    proposed, with its share of the labelled components as confidence.
    ``method`` says which model made the proposal.  If no component has a
    sector, there is nothing to propose and both are null.
    """
    texts = cut_lineage(component_texts(aiuti, componenti), persist_fallback=False)
    labelled = texts.where(F.col("sector").isNotNull())
    missing = texts.where(F.col("sector").isNull()).drop("sector")
    columns = ["ID_COMPONENTE_AIUTO", "CAR_AIUTO", "COR_AIUTO", "ANNO", "SETTORE_ATTIVITA"]
    evaluation = evaluate_sector_model(texts)
    if evaluation.accuracy > evaluation.majority_accuracy:
        proposed = propose_sectors(fit_sector_model(labelled), missing)
        return proposed.select(*columns, "proposed_sector", "confidence", F.lit("naive_bayes").alias("method"))
    counts = labelled.groupBy("sector").agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.desc("_n"), F.asc("sector")).first()
    sector, share = (top["sector"], top["_n"] / labelled.count()) if top else (None, None)
    return missing.select(
        *columns, F.lit(sector).cast("string").alias("proposed_sector"), F.lit(share).cast("double").alias("confidence"),
        F.lit("most_common").alias("method"),
    )


@dataclass(frozen=True)
class SectorEvaluation:
    test_rows: int
    accuracy: float
    majority_accuracy: float


def evaluate_sector_model(texts: DataFrame, test_fraction: float = 0.2, seed: int = 7) -> SectorEvaluation:
    """Held-out accuracy of the sector model against the most-common-sector baseline."""
    labelled = texts.where(F.col("sector").isNotNull())
    bucket = F.abs(F.xxhash64("ID_COMPONENTE_AIUTO", "COR_AIUTO", "ANNO", F.lit(seed))) % 1000
    train = labelled.where(bucket >= int(test_fraction * 1000))
    test = labelled.where(bucket < int(test_fraction * 1000))
    top = train.groupBy("sector").count().orderBy(F.desc("count"), "sector").first()
    if top is None:
        return SectorEvaluation(0, 0.0, 0.0)
    model = fit_sector_model(train)
    predicted = propose_sectors(model, test.withColumnRenamed("sector", "true_sector"))
    stats = predicted.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("proposed_sector") == F.col("true_sector")).cast("double")).alias("acc"),
        F.avg((F.lit(top["sector"]) == F.col("true_sector")).cast("double")).alias("base"),
    ).first()
    return SectorEvaluation(stats["n"], stats["acc"] or 0.0, stats["base"] or 0.0)


# ---------------------------------------------------------------------------
# Amount anomalies
# ---------------------------------------------------------------------------

ANOMALY_THRESHOLD = 3.5
MIN_CONTEXT_SIZE = 20
_MAD_SCALE = 1.4826
# Smallest spread, in powers of ten: where most amounts are equal, others may still differ about twofold.
MIN_SPREAD = 0.1
_CONTEXTS = [
    ("measure_type_year", ["CAR", "COD_STRUMENTO", "ANNO"]),
    ("type_year", ["COD_STRUMENTO", "ANNO"]),
    ("type", ["COD_STRUMENTO"]),
    ("all", []),
]


def instruments_with_measure(componenti: DataFrame, strumenti: DataFrame) -> DataFrame:
    """Instrument rows with the measure (CAR) of their component; unlinked ones keep a null CAR."""
    links = (
        componenti.where(all_not_null(["ID_COMPONENTE_AIUTO", "ANNO"]))
        .select("ID_COMPONENTE_AIUTO", "ANNO", F.col(COMPONENT_GRANT_KEY[0]).alias("CAR"))
        .groupBy("ID_COMPONENTE_AIUTO", "ANNO")
        .agg(F.min("CAR").alias("CAR"))
    )
    return strumenti.join(links, ["ID_COMPONENTE_AIUTO", "ANNO"], "left")


def _context_stats(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Count, median and median absolute deviation of ``log_amount`` per context."""
    first = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(f"n_{name}"),
        F.percentile_approx("log_amount", 0.5, 1000).alias(f"med_{name}"),
    )
    dev = df.join(first, keys, "inner")
    mad = dev.groupBy(*keys).agg(
        F.percentile_approx(F.abs(F.col("log_amount") - F.col(f"med_{name}")), 0.5, 1000).alias(f"mad_{name}")
    )
    return first.join(mad, keys, "inner")


def _overall_stats(df: DataFrame, name: str) -> list:
    """The same three figures over all instruments, as literal columns."""
    row = df.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("log_amount", 0.5, 1000).alias("med")).first()
    mad = None
    if row["med"] is not None:
        mad = df.agg(F.percentile_approx(F.abs(F.col("log_amount") - F.lit(row["med"])), 0.5, 1000)).first()[0]
    return [
        F.lit(row["n"]).cast("long").alias(f"n_{name}"),
        F.lit(row["med"]).cast("double").alias(f"med_{name}"),
        F.lit(mad).cast("double").alias(f"mad_{name}"),
    ]


def amount_anomalies(componenti: DataFrame, strumenti: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Instruments whose amounts look implausible, with the reason and the expected range."""
    inst = instruments_with_measure(componenti, strumenti).withColumn(
        "log_amount", F.when(F.col("IMPORTO_NOMINALE") > 0, F.log10("IMPORTO_NOMINALE"))
    )
    inst = cut_lineage(inst, persist_fallback=False)
    positive = inst.where(F.col("log_amount").isNotNull())
    scored = inst
    for name, keys in _CONTEXTS:
        if keys:
            scored = scored.join(_context_stats(positive, keys, name), keys, "left")
        else:
            scored = scored.select("*", *_overall_stats(positive, name))
    chosen_med, chosen_mad, chosen_ctx = F.lit(None).cast("double"), F.lit(None).cast("double"), F.lit(None).cast("string")
    for name, _ in reversed(_CONTEXTS):
        usable = F.col(f"n_{name}") >= MIN_CONTEXT_SIZE
        chosen_med = F.when(usable, F.col(f"med_{name}")).otherwise(chosen_med)
        chosen_mad = F.when(usable, F.col(f"mad_{name}")).otherwise(chosen_mad)
        chosen_ctx = F.when(usable, F.lit(name)).otherwise(chosen_ctx)
    spread = F.greatest(_MAD_SCALE * chosen_mad, F.lit(MIN_SPREAD))
    score = F.abs(F.col("log_amount") - chosen_med) / spread
    reason = (
        F.when(F.col("IMPORTO_NOMINALE") == 0, F.lit("zero nominal amount"))
        .when(F.col("IMPORTO_NOMINALE") < 0, F.lit("negative nominal amount"))
        .when(F.col("ELEMENTO_DI_AIUTO") > F.col("IMPORTO_NOMINALE"), F.lit("aid element above nominal"))
        .when(score > threshold, F.lit("unusual amount for its context"))
    )
    out = scored.select(
        "ID_COMPONENTE_AIUTO", "CAR", "COD_STRUMENTO", "ANNO", "IMPORTO_NOMINALE", "ELEMENTO_DI_AIUTO",
        chosen_ctx.alias("context"),
        F.pow(F.lit(10.0), chosen_med - threshold * spread).alias("expected_low"),
        F.pow(F.lit(10.0), chosen_med + threshold * spread).alias("expected_high"),
        score.alias("score"),
        reason.alias("reason"),
    )
    return out.where(F.col("reason").isNotNull())
