"""Weakly supervised quality classifier: a linear model on hashed words, fit to heuristic labels."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    col,
    concat,
    floor,
    get,
    lit,
    log2,
    regexp_extract_all,
    size,
    stack,
    struct,
)

from spokeline.llm.corpus import let, sample_by_hash, text_or_empty
from spokeline.llm.label_model import LabelModel, Rule, fit_label_model
from spokeline.llm.signals import with_signals
from spokeline.storage import checkpoint, create_scratch_folder

# The overlap is intentional: a labeller's accuracy can only be estimated where others check for
# the same defect.
LABELLERS = (
    Rule.on("words", "n_words", good=">= 50", bad="< 10"),
    Rule.on("characters", "word_chars", good=">= 200", bad="< 50"),
    Rule.on("vocabulary", "n_distinct_words", good=">= 40", bad="< 10"),
    Rule.on(
        "variety",
        "try_divide(ln(n_distinct_words), ln(n_words))",
        good=">= 0.85",
        bad="< 0.75",
    ),
    Rule.on(
        "reuse", "try_divide(n_words, n_distinct_words)", good="<= 2.5", bad=">= 5"
    ),
    Rule.on(
        "repeated_lines", "try_divide(n_dup_lines, n_lines)", good="<= 0.1", bad="> 0.3"
    ),
    Rule.on("symbols", "try_divide(n_symbols, n_words)", good="<= 0.05", bad=">= 0.2"),
    Rule.on(
        "capitals", "try_divide(n_capitals, word_chars)", good="<= 0.15", bad=">= 0.4"
    ),
    Rule.on(
        "plain_words", "try_divide(n_plain_words, n_words)", good=">= 0.9", bad="< 0.7"
    ),
    Rule(
        "function_words",
        good="n_function_words > 0.1 * n_words",
        bad="n_function_words < 0.03 * n_words AND n_words >= 30",
    ),
)
_EXAMPLES_PER_TASK = 1000
_LENGTH_WEIGHT = 3


@dataclass(frozen=True)
class QualityClassifier:
    label_model: LabelModel
    scorer: LogisticRegressionModel

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` (0 to 1) and ``kept`` (``score >= threshold``), without a shuffle.

        The score depends only on the full text, and null text is treated as empty. All rows are
        preserved, and existing columns with these names are overwritten.
        """
        docs = docs.drop("score", "kept")
        packed = docs.select(
            struct("*").alias("document"), text_or_empty().alias("text")
        )
        scored = self.scorer.transform(_with_features(packed, self.scorer.numFeatures))
        rows = scored.select(
            "document.*", vector_to_array(col("probability"))[1].alias("score")
        )
        return rows.withColumn("kept", col("score") >= threshold)


def train_quality_classifier(
    docs: DataFrame,
    labellers: Sequence[Rule] = LABELLERS,
    sample_size: int = 10_000,
    buckets: int = 1 << 16,
) -> QualityClassifier:
    """Estimate the labellers' accuracies on all documents, and fit a scorer to their posteriors.

    Labellers are conditions on the counts from ``with_signals``. The scorer is a logistic
    regression over ``buckets`` hashed features. It is trained on at most ``sample_size`` distinct
    texts, sampled by hash, plus the empty string, so training also works on an empty table. Each
    text is used as an example of both classes, weighted by its posterior.
    """
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    label_model = fit_label_model(with_signals(texts), labellers)

    sample = sample_by_hash(texts, "text", sample_size, texts.count())
    n_partitions = min(
        spark.sparkContext.defaultParallelism, sample_size // _EXAMPLES_PER_TASK + 1
    )
    sample = sample.union(spark.sql("SELECT '' AS text")).repartition(
        n_partitions, "text"
    )
    p_good = label_model.posterior()
    weighted_labels = stack(lit(2), lit(1.0), p_good, lit(0.0), 1 - p_good).alias(
        "label", "weight"
    )
    examples = _with_features(with_signals(sample), buckets).select(
        "features", weighted_labels
    )
    # L1 regularisation keeps the model from overfitting to rare words in individual examples.
    regression = LogisticRegression(
        weightCol="weight", regParam=3e-3, elasticNetParam=1.0, maxIter=40, tol=1e-4
    )
    # Save and reload: a newly fitted model references its training data and session, which can't
    # be serialised for tasks.
    model_path = f"{create_scratch_folder(spark, 'quality')}/scorer"
    regression.fit(checkpoint(examples)).save(model_path)
    return QualityClassifier(label_model, LogisticRegressionModel.load(model_path))


def _with_features(texts: DataFrame, buckets: int) -> DataFrame:
    """Add L2-normalised hashed counts of words, punctuation, symbols, capitals and repetition."""
    words = regexp_extract_all("text", lit(r"[\p{L}\p{N}]++"), 0)
    char_terms = regexp_extract_all("text", lit(r"\p{Lu}{2}|[\p{P}\p{S}]"), 0)
    terms = texts.withColumn("terms", concat(let(words, _word_terms), char_terms))
    counts = HashingTF(
        inputCol="terms", outputCol="counts", numFeatures=buckets
    ).transform(terms)
    return Normalizer(inputCol="counts", outputCol="features").transform(counts)


def _word_terms(words: Column) -> Column:
    """Return the distinct words, a token per consecutive repeat, and a weighted length token."""
    repeats = F.filter(words, lambda word, index: word == get(words, index - 1))
    length_token = concat(lit("<length>"), floor(log2(size(words) + 1)))
    special_tokens = array_repeat(lit("<echo>"), size(repeats)), array_repeat(
        length_token, _LENGTH_WEIGHT
    )
    return concat(array_distinct(words), *special_tokens)
