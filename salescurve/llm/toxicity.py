"""Toxicity scoring with a convolutional network and per-language rejection thresholds."""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    floor,
    least,
    length,
    lit,
    row_number,
    sequence,
    when,
    xxhash64,
)

from salescurve.llm.convolution import (
    STEMS,
    NetworkConfig,
    Network,
    fit_network,
    hash_word_buckets,
)
from salescurve.llm.samples import sample_labels, clean_labels, with_texts
from salescurve.llm.tables import (
    broadcast_if_small,
    filter_by_document_keys,
    text_key,
    select_texts,
)
from salescurve.llm.tasks import Columns, BroadcastValue, map_texts
from salescurve.llm.words import Ragged
from salescurve.sources.scratch import materialize

# Number of equal steps from 0 to 1 in the threshold grid search.
_THRESHOLD_STEPS = 100


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8000,
    max_characters: int = 16_000_000,
    config: NetworkConfig = NetworkConfig(),
) -> Network:
    """Train on a bounded sample of the documents listed in `labels` (`doc_id`, `label`).

    Samples up to half of `max_examples` per class, then takes whole texts from alternating classes
    while they fit in `max_characters`. Texts longer than a tenth of that budget are excluded.
    """
    labels = materialize(clean_labels(labels))
    max_per_class = max_examples // 2
    clean, toxic = (
        sample_labels(labels.where(col("label") == label), docs, max_per_class)
        for label in (0, 1)
    )
    examples = with_texts(clean.union(toxic), docs)
    examples = materialize(examples.where(length("text") <= max_characters // 10))

    sizes = examples.select("doc_id", "label", xxhash64("doc_id"), length("text"))
    sizes = (
        sizes.toDF("doc_id", "label", "lot", "characters").toPandas().sort_values("lot")
    )
    sizes = sizes.assign(turn=sizes.groupby("label").cumcount()).sort_values(
        ["turn", "label"]
    )
    selected_ids = sizes[sizes.characters.cumsum() <= max_characters].doc_id
    selected_ids_df = docs.sparkSession.createDataFrame(
        pa.table({"doc_id": pa.array(selected_ids, pa.int64())})
    )

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        buckets = hash_word_buckets(batch["text"])
        return {"buckets": Ragged(buckets.values.ravel(), buckets.bounds * len(STEMS))}

    examples = examples.join(broadcast(selected_ids_df), "doc_id")
    table = map_texts(
        examples, encode_batch, "doc_id long, label int, buckets array<int>"
    ).toArrow()
    order = table["doc_id"].to_numpy().argsort()
    features = [
        table["buckets"][i].values.to_numpy().reshape(-1, len(STEMS)) for i in order
    ]
    return fit_network(features, table["label"].to_numpy()[order], config)


def score_toxicity(docs: DataFrame, network: Network) -> DataFrame:
    """Return `doc_id`, `text_key`, `lang` and a toxicity `score` from 0 to 1 for each row.

    Each text is scored in full, independently of other rows. A null or wordless text gets the
    baseline score, with no convolution filter activated. `lang` is optional in `docs`.
    """
    broadcast_network = BroadcastValue(docs.sparkSession, network)
    lang = (
        (col("lang") if "lang" in docs.columns else lit(None))
        .cast("string")
        .alias("lang")
    )
    return map_texts(
        select_texts(docs, text_key(), lang),
        lambda batch: {"score": broadcast_network.value.score(batch["text"])},
        "doc_id long, text_key long, lang string, score double",
    )


def fit_language_thresholds(
    scores: DataFrame, labels: DataFrame, false_negative_cost: float = 1.0
) -> DataFrame:
    """Find the `threshold` per `lang` that minimizes misclassification cost on all labelled rows.

    A false positive costs 1 and a false negative costs `false_negative_cost`. Deviation from 0.5
    is penalized linearly, up to a cost of 4 at either end, to avoid overitting to a few labels.
    """
    score_bin = least(
        floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1)
    ).alias("step")
    histogram = (
        scores.join(clean_labels(labels), "doc_id")
        .groupBy("lang", score_bin, "label")
        .count()
    )
    cutoff = col("cut")
    error_cost = (
        when((col("label") == 0) & (col("step") >= cutoff), col("count"))
        .when(
            (col("label") == 1) & (col("step") < cutoff),
            col("count") * false_negative_cost,
        )
        .otherwise(0)
    )
    candidates = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    costs = candidates.groupBy("lang", "cut").agg(F.sum(error_cost).alias("cost"))
    cost_window = Window.partitionBy("lang").orderBy(
        col("cost") + F.abs(8 * cutoff / _THRESHOLD_STEPS - 4), cutoff
    )
    best = costs.withColumn("rank", row_number().over(cost_window)).where(
        col("rank") == 1
    )
    return best.select("lang", (cutoff / _THRESHOLD_STEPS).alias("threshold"))


def flag_toxic(
    docs: DataFrame,
    labels: DataFrame,
    network: Network | None = None,
    false_negative_cost: float = 1.0,
) -> DataFrame:
    """Score every row and add its language's `threshold` and a `rejected` flag.

    Trains a network if none is given. The threshold defaults to 0.5 for null or unlabelled languages.
    """
    scores = materialize(score_toxicity(docs, network or fit_toxicity(docs, labels)))
    thresholds = materialize(
        fit_language_thresholds(scores, labels, false_negative_cost)
    )
    threshold = coalesce("threshold", lit(0.5))
    return scores.join(broadcast_if_small(thresholds), "lang", "left").select(
        *scores.columns,
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("rejected"),
    )


def drop_toxic(
    docs: DataFrame, labels: DataFrame, network: Network | None = None
) -> DataFrame:
    """Drop rejected rows from `docs`. Rows with the same ID and text are kept or dropped together."""
    return filter_by_document_keys(
        docs, flag_toxic(docs, labels, network).where("rejected"), "anti"
    )
