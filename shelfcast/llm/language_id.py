"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal (McMahan et al., 2013) using L1 and L2 regularization. In each epoch,
slices of a sample are trained in parallel and Spark averages their updates. A held-out slice is used to fit
the temperature that turns the logits into calibrated probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from shelfcast.llm.support.arrays import list_array, run_starts
from shelfcast.llm.support.broadcasting import broadcast_object
from shelfcast.llm.support.corpus import texts
from shelfcast.llm.support.model_files import read_model, write_model
from shelfcast.llm.support.text import normalize_texts, iter_text_blocks
from shelfcast.storage.workspace import scratch_folder, stored

UNDETERMINED = "und"

_LETTER = r"\p{L}"
_TEMPERATURES = np.geomspace(0.05, 20, 121)
# Updates are summed as fixed-point integers at this scale, so the result does not depend on summation order.
_FIXED_POINT_SCALE = 1 << 30


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for a language classifier.

    Document frequencies are computed over all labelled rows. The weights and the temperature are fitted on at
    most ``rows_per_language`` rows per language. More than ``max_languages`` distinct labels raise an error,
    which limits the model to ``max_languages * 2**hash_bits`` weights.
    """

    max_ngram: int = 3
    hash_bits: int = 18
    rows_per_language: int = 2_500
    max_languages: int = 128
    n_slices: int = 4
    n_epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageClassifier:
    """A trained classifier: sorted languages, inverse document frequencies, and one row of weights per language."""

    settings: LanguageSettings
    languages: tuple[str, ...]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageSettings = LanguageSettings()
    ) -> LanguageClassifier:
        """Train on the rows that have a ``lang`` and a letter in their ``text``. Rows are not deduplicated."""
        spark = docs.sparkSession
        labelled = texts(docs, "lang").filter(
            col("lang").isNotNull() & col("text").rlike(_LETTER)
        )
        counts = dict(
            labelled.groupBy("lang").count().limit(settings.max_languages + 1).collect()
        )
        if len(counts) > settings.max_languages:
            raise ValueError(
                f"The documents have more than {settings.max_languages} languages."
            )
        zero_weights = np.zeros((len(counts), 1 << settings.hash_bits), np.float32)
        model = cls(
            settings,
            tuple(sorted(counts)),
            _compute_idf(labelled, sum(counts.values()), settings),
            zero_weights,
        )
        if not counts:
            return model
        with scratch_folder(spark, "languages") as scratch:
            schema = "label int, place int, slice int, buckets array<int>, values array<float>"
            vectorise = partial(_vectorise, settings, model.idf)
            examples = stored(
                _sample_per_language(labelled, counts, settings).mapInArrow(
                    vectorise, schema
                ),
                scratch,
            )
            model = replace(
                model,
                weights=_train(examples.filter("slice > 0"), len(counts), settings),
            )
            return replace(
                model,
                temperature=_calibrate_temperature(
                    examples.filter("slice = 0"), model.weights
                ),
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageClassifier:
        """Load a saved classifier, for example to apply it to an unlabelled corpus."""
        metadata, arrays = read_model(spark, path)
        settings = LanguageSettings(**metadata["settings"])
        return cls(
            settings,
            tuple(metadata["languages"]),
            arrays["idf"],
            arrays["weights"],
            metadata["temperature"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new file."""
        metadata = {
            "settings": asdict(self.settings),
            "languages": self.languages,
            "temperature": self.temperature,
        }
        write_model(spark, path, metadata, idf=self.idf, weights=self.weights)

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and its probability ``score``, using only ``text``.

        A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages.
        Ties go to the first language. All rows are preserved, including duplicates and rows without an id.
        """
        broadcast_model = broadcast_object(docs.sparkSession, self)

        def predict_batch(column: pa.Array) -> pa.Array:
            blocks = iter_text_blocks([pa.record_batch({"text": column})])
            return pa.concat_arrays(
                [broadcast_model.value._guess(block["text"]) for block in blocks]
            )

        # Marked nondeterministic so that a filter on the result does not make Spark evaluate the UDF twice.
        predict_udf = arrow_udf(
            predict_batch, "lang_pred string, score double"
        ).asNondeterministic()
        prediction = predict_udf(coalesce("text", lit("")))
        return docs.drop("lang_pred", "score").select("*", inline(array(prediction)))

    def _guess(self, block: pa.Array) -> pa.StructArray:
        probs = np.zeros((len(block), 1 + len(self.languages)))
        if self.languages:
            logits = _logits(
                self.weights, len(block), *_tf_idf(block, self.idf, self.settings)
            )
            has_letter = pc.match_substring_regex(block, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probs[has_letter, 1:] = np.exp(
                _log_softmax(logits[has_letter] / self.temperature)
            )
        labels = pa.array([UNDETERMINED, *self.languages]).take(probs.argmax(axis=1))
        return pa.StructArray.from_arrays(
            [labels, probs.max(axis=1)], ["lang_pred", "score"]
        )


def _count_ngrams(
    block: pa.Array, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams of letters and word separators as ``(row, bucket, count)``, sorted by row and bucket."""
    normalized = normalize_texts(block.to_pylist(), "LM")
    key_type = np.uint32 if len(block) << settings.hash_bits <= 1 << 32 else np.uint64
    row_keys = np.repeat(
        np.arange(len(block), dtype=key_type) << settings.hash_bits,
        np.diff(normalized.bounds),
    )
    keys = []
    hashes = np.zeros(len(row_keys) + 1, np.uint32)
    for offset in range(settings.max_ngram):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ normalized.codes[offset:]
        ) * np.uint32(0x9E3779B1)
        is_same_row = row_keys[offset:] == row_keys[: len(hashes)]
        keys.append(
            (row_keys[offset:] | hashes >> 32 - settings.hash_bits)[is_same_row]
        )
    keys = np.sort(np.concatenate(keys))
    starts = np.flatnonzero(run_starts(keys))
    distinct = keys[starts].astype(np.int64)
    return (
        distinct >> settings.hash_bits,
        distinct & (1 << settings.hash_bits) - 1,
        np.diff(starts, append=len(keys)),
    )


def _tf_idf(
    block: pa.Array, idf: np.ndarray, settings: LanguageSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors with sublinear term frequencies, as ``(row, bucket, value)``."""
    rows, buckets, counts = _count_ngrams(block, settings)
    values = (1 + np.log(counts.astype(np.float32))) * idf[buckets]
    return rows, buckets, values / np.sqrt(np.bincount(rows, values * values))[rows]


def _logits(
    weights: np.ndarray,
    n_rows: int,
    rows: np.ndarray,
    buckets: np.ndarray,
    values: np.ndarray,
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(rows, lang_weights[buckets] * values, n_rows)
            for lang_weights in weights
        ],
        axis=1,
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _compute_idf(
    labelled: DataFrame, n_docs: int, settings: LanguageSettings
) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << settings.hash_bits, np.int64)
        for block in iter_text_blocks(batches):
            counts += np.bincount(
                _count_ngrams(block["text"], settings)[1], minlength=len(counts)
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partition_counts = labelled.select("text").mapInArrow(
        count_doc_frequencies, "bucket bigint, n bigint"
    )
    totals = partition_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    doc_frequencies = np.bincount(
        totals["bucket"].to_numpy(), totals["n"].to_numpy(), 1 << settings.hash_bits
    )
    return (1 + np.log((1 + n_docs) / (1 + doc_frequencies))).astype(np.float32)


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], settings: LanguageSettings
) -> DataFrame:
    """Sample the rows with the smallest hashes per language and assign them to slices round-robin.

    Slice 0 is held out for calibration. Rows are downsampled to about twice the sample size before ranking,
    so a single task never has to sort all rows of a large language.
    """
    languages = sorted(counts)
    label = (array_position(lit(languages), col("lang")) - 1).cast("int")
    sample_fraction = lit(
        [2 * settings.rows_per_language / counts[language] for language in languages]
    )[label]
    uniform_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2.0**53
    return (
        labelled.filter(uniform_hash < sample_fraction)
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("lang").orderBy(uniform_hash, "text")),
        )
        .filter(col("place") <= settings.rows_per_language)
        .select(
            label.alias("label"),
            "place",
            (col("place") % (settings.n_slices + 1)).alias("slice"),
            "text",
        )
    )


def _vectorise(
    settings: LanguageSettings, idf: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        rows, buckets, values = _tf_idf(block["text"], idf, settings)
        lengths = np.bincount(rows, minlength=len(block))
        vectors = block.drop_columns("text").append_column(
            "buckets", list_array(buckets.astype(np.int32), lengths)
        )
        yield vectors.append_column(
            "values", list_array(values.astype(np.float32), lengths)
        )


def _solve_ftrl_weights(
    linear: np.ndarray, grad_sq: np.ndarray, settings: LanguageSettings
) -> np.ndarray:
    """Return the weights that minimise the cumulative linearised loss plus the elastic-net penalty."""
    soft_thresholded = linear - np.clip(linear, -settings.l1, settings.l1)
    return -soft_thresholded / (
        (settings.beta + np.sqrt(grad_sq)) / settings.alpha + settings.l2
    )


def _train(
    examples: DataFrame, n_languages: int, settings: LanguageSettings
) -> np.ndarray:
    state = np.zeros((2, 1 << settings.hash_bits, n_languages), np.float32)
    slices = examples.repartitionById(settings.n_slices, "slice").groupBy("slice")
    for _ in range(settings.n_epochs):
        state_bc = examples.sparkSession.sparkContext.broadcast(state)
        updates = slices.applyInArrow(
            _make_ftrl_learner(state_bc, settings), "cell bigint, change bigint"
        )
        totals = updates.groupBy("cell").agg(F.sum("change").alias("change")).toArrow()
        state_bc.destroy()
        state.flat[totals["cell"].to_numpy()] += totals["change"].to_numpy() / (
            _FIXED_POINT_SCALE * settings.n_slices
        )
    return np.ascontiguousarray(_solve_ftrl_weights(*state, settings).T)


def _make_ftrl_learner(state_bc: Broadcast, settings: LanguageSettings):
    def train_slice(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("place", "ascending"), ("label", "ascending")])
        state = state_bc.value.copy()
        for label, buckets, values in zip(
            examples["label"].to_pylist(), examples["buckets"], examples["values"]
        ):
            buckets = buckets.values.to_numpy()
            values = values.values.to_numpy()
            linear, grad_sq = state.take(buckets, axis=1)
            weights = _solve_ftrl_weights(linear, grad_sq, settings)
            errors = np.exp(_log_softmax(values @ weights))
            errors[label] -= 1
            gradient = np.outer(values, errors)
            new_grad_sq = grad_sq + gradient * gradient
            state[0, buckets] = (
                linear
                + gradient
                - (np.sqrt(new_grad_sq) - np.sqrt(grad_sq)) / settings.alpha * weights
            )
            state[1, buckets] = new_grad_sq
        state -= state_bc.value
        cells = np.flatnonzero(state)
        return pa.table(
            {
                "cell": cells,
                "change": (state.flat[cells] * np.float64(_FIXED_POINT_SCALE)).astype(
                    np.int64
                ),
            }
        )

    return train_slice


def _calibrate_temperature(examples: DataFrame, weights: np.ndarray) -> float:
    """Return the temperature that minimises cross-entropy on the held-out examples.

    As in Platt scaling, labels are smoothed by about the weight of one example. Otherwise a perfectly
    classified sample would push the confidence of every prediction towards 1.
    """
    n_examples = examples.count()
    if n_examples < 2 * len(weights):
        return 1.0
    smoothing = 1 / (n_examples + 2)

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.repeat(
                np.arange(len(batch)), batch["buckets"].value_lengths().to_numpy()
            )
            vectors = (
                batch[name].flatten().to_numpy() for name in ("buckets", "values")
            )
            logits = _logits(weights, len(batch), rows, *vectors)
            targets = (
                smoothing / len(weights)
                + (1 - smoothing) * np.eye(len(weights))[batch["label"].to_numpy()]
            )
            loss = [
                -(targets * _log_softmax(logits / temperature)).sum()
                for temperature in _TEMPERATURES
            ]
            yield pa.record_batch({"temperature": _TEMPERATURES, "loss": loss})

    totals = (
        examples.mapInArrow(compute_losses, "temperature double, loss double")
        .groupBy("temperature")
        .sum("loss")
    )
    return totals.orderBy("sum(loss)", "temperature").first()["temperature"]
