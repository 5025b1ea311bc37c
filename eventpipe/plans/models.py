"""Text classification and clustering of pins by title, description and tags."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    log,
    lower,
    pmod,
    right,
    struct,
    transform,
    when,
    xxhash64,
)

from eventpipe import record
from eventpipe.functions.text import extract_alphanumeric_tokens
from eventpipe.operators.itemsets import ItemSets
from eventpipe.operators.scoring import best_labels
from eventpipe.operators.skew import lookup
from eventpipe.scratch import Workspace, materialize

# Minimum odds ratio for a word to count as predictive of a category.
_MIN_ODDS_RATIO = 1.5
# Weights are fixed-point integers (millionths), so sums do not depend on the order of addition.
_WEIGHT_SCALE = 10**6
# A pin with more distinct words than this is split across multiple rows and tasks.
_WORDS_PER_ROW = 2**12

_THEME_FEATURES = 2**13
# Words are hashed into this many buckets before aggregation, which bounds each pin's row size.
_WORD_HASH_BUCKETS = 2**20
# k-means stops only on convergence, when no centroid moves by more than this cosine distance.
_THEME_TOLERANCE = 1e-3
_UNLIMITED = 2**31 - 1
# A constant feature added to every pin, so that pins without words still have a non-zero vector.
_FEATURE_EPSILON = 1e-3
_PINS_PER_TASK = 250_000
_MIN_TASKS = 8

# Pins whose ID ends in one of these are held out from training.
_HOLDOUT_SUFFIXES = ["0", "1", "2"]


class Predictions(NamedTuple):
    pins: DataFrame
    # The fraction of held-out pins classified correctly, or None if the holdout set is empty.
    accuracy: float | None


def predict_categories(pins: DataFrame) -> Predictions:
    """Predict each pin's category from its words' log odds, and evaluate on held-out pins.

    Each pin gets a ``role`` (train, test or unlabelled) and a ``predicted_category``. The model is
    a sparse table keyed by word and category, so it scales to any number of either. Pins with no
    predictive words fall back to the most common category.
    """
    role = (
        when(isnull("category"), "unlabelled")
        .when(right("unique_id", lit(1)).isin(_HOLDOUT_SUFFIXES), "test")
        .otherwise("train")
    )
    pins = pins.filter(isnotnull("unique_id"))
    with Workspace(pins.sparkSession, "categories") as workspace:
        splits = pins.groupBy("unique_id").agg(F.min("category").alias("category"))
        splits = workspace.store(splits.withColumn("role", role), "roles")
        word_sets = ItemSets.of(
            pins, "unique_id", _word_hashes(), workspace, _WORDS_PER_ROW
        )
        training = splits.filter(col("role") == "train")
        category_sizes = workspace.store(
            training.groupBy("category").agg(count("*").alias("size")), "sizes"
        )

        chunks = word_sets.chunks.selectExpr("owner AS unique_id", "items")
        occurrences = chunks.join(training, "unique_id").selectExpr(
            "category", "explode(items) AS word"
        )
        weights = _word_weights(occurrences, category_sizes, workspace).toDF(
            "item", "label", "weight"
        )
        top_labels = best_labels(word_sets, weights).toDF("unique_id", "choice")
        majority_class = category_sizes.agg(
            F.max(struct("size", "category")).category
        ).scalar()
        predictions = splits.join(top_labels, "unique_id", "left").select(
            *splits.columns,
            coalesce("choice", majority_class).alias("predicted_category"),
        )
        predictions = materialize(predictions, "predictions")
    is_correct = col("category").eqNullSafe(col("predicted_category")).cast("int")
    accuracy = predictions.filter(col("role") == "test").agg(avg(is_correct)).first()[0]
    return Predictions(predictions, accuracy)


def find_themes(pins: DataFrame, num_themes: int = 40) -> DataFrame:
    """Assign each pin a ``theme`` ID below ``num_themes`` using k-means on TF-IDF word features.

    Uses cosine distance, since Euclidean distance would assign most pins to the most generic theme.
    """
    documents = _build_pin_features(pins)
    pin_count = documents.count()
    if pin_count == 0:
        return documents.select("unique_id", "category", lit(0).alias("theme"))

    idf_model = IDF(minDocFreq=2, inputCol="features", outputCol="weighted").fit(
        documents
    )
    assembler = VectorAssembler(inputCols=["weighted", "faint"], outputCol="direction")
    kmeans = KMeans(
        featuresCol="direction",
        predictionCol="theme",
        k=num_themes,
        distanceMeasure="cosine",
        tol=_THEME_TOLERANCE,
        maxIter=_UNLIMITED,
        seed=0,
        # The block solver fails when there are fewer distinct pins than themes.
        solver="row",
    )

    def assemble_features(df: DataFrame) -> DataFrame:
        epsilon = lit(_FEATURE_EPSILON)
        return assembler.transform(idf_model.transform(df).withColumn("faint", epsilon))

    # k-means initialization depends on partitioning and row order, so derive both from the data.
    num_partitions = max(pin_count // _PINS_PER_TASK, _MIN_TASKS)
    partitioned = documents.repartition(
        num_partitions, "unique_id"
    ).sortWithinPartitions("unique_id")
    model = kmeans.fit(assemble_features(partitioned))
    return model.transform(assemble_features(documents)).select(
        "unique_id", "category", "theme"
    )


def _word_weights(
    occurrences: DataFrame, category_sizes: DataFrame, workspace: Workspace
) -> DataFrame:
    """Compute the ``weight`` of each ``word`` for each ``category`` it is predictive of.

    The weight is the log ratio of the category's odds among pins containing the word to the odds
    expected by chance. Add-one (Laplace) smoothing limits the influence of rare words.
    """
    pair_counts = workspace.store(
        occurrences.groupBy("word", "category").agg(count("*").alias("seen")), "counts"
    )
    doc_freqs = workspace.store(
        pair_counts.groupBy("word").agg(F.sum("seen").alias("users")), "users"
    )
    expected_count = col("users") * (
        col("size") / category_sizes.agg(F.sum("size")).scalar()
    )

    def compute_smoothed_odds(category_count: Column) -> Column:
        return (category_count + 1) / (col("users") - category_count + 1)

    counts = lookup(
        lookup(pair_counts, doc_freqs, ["word"]),
        category_sizes,
        ["category"],
        keys_like=pair_counts,
    )
    odds_ratios = counts.withColumn(
        "ratio",
        compute_smoothed_odds(col("seen")) / compute_smoothed_odds(expected_count),
    )
    weight = F.round(log("ratio") * _WEIGHT_SCALE).cast("long").alias("weight")
    predictive_words = odds_ratios.filter(col("ratio") >= _MIN_ODDS_RATIO)
    return workspace.store(
        predictive_words.select("word", "category", weight), "weights"
    )


def _build_pin_features(pins: DataFrame) -> DataFrame:
    """Build one row per pin, with its minimum category and all its words as hashed ``features``."""
    hash_bucket = pmod("word", lit(_WORD_HASH_BUCKETS)).cast("int")
    buckets_per_pin = (
        pins.filter(isnotnull("unique_id"))
        .withColumn("word", explode_outer(_word_hashes()))
        .groupBy("unique_id")
        .agg(
            F.min("category").alias("category"), collect_set(hash_bucket).alias("codes")
        )
    )
    hashing_tf = HashingTF(
        inputCol="codes", outputCol="features", numFeatures=_THEME_FEATURES, binary=True
    )
    return materialize(hashing_tf.transform(buckets_per_pin).drop("codes"), "documents")


def _word_hashes() -> Column:
    """Return the distinct words of a row as 64-bit hashes."""
    words = extract_alphanumeric_tokens(
        lower(concat_ws(" ", *record.DESCRIPTIVE_FIELDS))
    )
    return array_distinct(transform(words, lambda word: xxhash64(word)))
