"""Toxicity scores from gradient-boosted trees over dense features, with isotonic calibration."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.types import ArrayType, DoubleType, StructType

from barmill.functions.formulas import with_expr_columns, aliased_columns
from barmill.llm.batches import rebatch_by_text_size
from barmill.llm.corpus import (
    ROW_KEY,
    select_valid_utf8_texts,
    row_hash,
    seeded_sample,
    take,
)
from barmill.llm.toxicity_features import TEXT_BYTES_AT_ONCE, Lexicon, features
from barmill.llm.toxicity_lexicon import learn_lexicons
from barmill.operators.keyed import hint_shuffle_join
from barmill.runtime import materialize, materialize_with_metrics

N_FOLDS = 5
N_TREES = 20
TREE_DEPTH = 3
LEARNING_RATE = 0.2
MIN_LEAF_ROWS = 3
DEFAULT_THRESHOLD = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """Trained model returned by `fit`. If `trees` is None, every text scores `base_rate`."""

    base_rate: float
    lexicon: Lexicon = Lexicon()
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return doc_id and score for each row, the probability that its full text is toxic.

        Scores depend only on the text. Null and empty texts are scored with all features set to 0.
        Duplicate rows are preserved, and rows with a null id are dropped. Other columns are
        ignored, and empty input produces empty output.
        """
        return _with_scores(select_valid_utf8_texts(docs), self).select(
            "doc_id", "score"
        )


def fit(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, seed: int = 0
) -> ToxicityModel:
    """Train a model on at most `max_rows` documents labelled 0 or 1 in `labels` (doc_id, toxic).

    The lexicon is learned from the full sample, the trees from four fifths of it and the calibration
    from the holdout fold. Null labels are ignored. Identical texts are deduplicated and count as
    toxic if any of their labels is. Unless both classes are present, the model predicts the mean
    label for every text, or 0 if there are no labels.
    """
    texts_df = select_valid_utf8_texts(docs)
    labelled_df, label_metrics = materialize_with_metrics(
        labels.where(col("toxic").cast("int").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(*aliased_columns(label="max(int(toxic))"))
        .join(hint_shuffle_join(texts_df.select("doc_id")), "doc_id", "semi"),
        n_rows="count(*)",
    )
    sampled_labels = seeded_sample(
        labelled_df, ["doc_id"], max_rows, label_metrics["n_rows"], seed
    )
    sample = (
        texts_df.join(broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(*aliased_columns(doc_id="min(doc_id)", label="max(label)"))
    )
    sample, sample_metrics = materialize_with_metrics(
        with_expr_columns(
            sample, fold=f"int(pmod(xxhash64({seed}L, text), {N_FOLDS}))"
        ),
        base_rate="coalesce(avg(label), 0D)",
    )
    if sample_metrics["base_rate"] in (0, 1):
        return ToxicityModel(sample_metrics["base_rate"])

    lexicon, out_of_fold_lexicons = learn_lexicons(sample, N_FOLDS)
    # The features are only a few megabytes, so use one sorted partition for deterministic training.
    examples = (
        _with_features(sample, out_of_fold_lexicons)
        .repartition(1)
        .sortWithinPartitions("doc_id")
    )
    examples = materialize(examples)
    train_df = examples.where("fold != 0")
    holdout_df = examples.where("fold = 0")
    gbt_model = GBTClassifier(
        maxIter=N_TREES,
        maxDepth=TREE_DEPTH,
        stepSize=LEARNING_RATE,
        minInstancesPerNode=MIN_LEAF_ROWS,
        seed=seed,
    ).fit(examples if train_df.isEmpty() else train_df)
    calibrator = _fit_calibrator(_with_raw_scores(holdout_df, gbt_model))
    return ToxicityModel(sample_metrics["base_rate"], lexicon, gbt_model, calibrator)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the distinct rows of `docs` whose own text scores below `threshold`, with all columns."""
    non_toxic_df = _with_scores(select_valid_utf8_texts(docs, row_hash()), model).where(
        col("score") < threshold
    )
    return take(
        docs,
        with_expr_columns(non_toxic_df.select(ROW_KEY).distinct(), copies="1"),
        row_hash(),
    )


def _with_scores(df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` column. The `text` column must be valid UTF-8."""
    if model.trees is None:
        return df.withColumn("score", lit(model.base_rate))
    raw_scores = _with_raw_scores(
        _with_features(with_expr_columns(df, fold="0"), [model.lexicon]), model.trees
    )
    # Isotonic calibration has flat regions, so blend in a fraction of the raw score to break ties.
    return with_expr_columns(
        model.calibration.transform(raw_scores),
        score="0.999D * calibrated + 0.001D * raw",
    )


def _with_features(df: DataFrame, lexicons: Sequence[Lexicon]) -> DataFrame:
    """Replace `text` with a `features` vector, using the lexicon for each row's `fold`."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, TEXT_BYTES_AT_ONCE):
            for fold in batch["fold"].unique():
                fold_batch = batch.filter(pc.equal(batch["fold"], fold))
                columns = features(fold_batch["text"], lexicons[fold.as_py()])
                matrix = np.column_stack(list(columns.values()))
                offsets = np.arange(len(fold_batch) + 1) * len(columns)
                vectors = pa.ListArray.from_arrays(offsets, matrix.ravel())
                yield fold_batch.drop_columns("text").append_column("features", vectors)

    schema = StructType([*df.drop("text").schema]).add(
        "features", ArrayType(DoubleType())
    )
    return df.mapInArrow(process_batches, schema).withColumn(
        "features", array_to_vector("features")
    )


def _with_raw_scores(df: DataFrame, gbt_model: GBTClassificationModel) -> DataFrame:
    return gbt_model.transform(df).withColumn("raw", vector_to_array("probability")[1])


def _fit_calibrator(holdout_df: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic calibrator. A weak identity prior preserves raw scores where data is sparse."""
    prior_df = holdout_df.sparkSession.range(0, 11, numPartitions=1).select(
        *aliased_columns(raw="id / 10", label="id / 10", weight="0.5D")
    )
    calibration_df = holdout_df.select(
        "raw", *aliased_columns(label="double(label)", weight="1D")
    ).union(prior_df)
    isotonic = IsotonicRegression(
        featuresCol="raw", weightCol="weight", predictionCol="calibrated"
    )
    return isotonic.fit(calibration_df)
