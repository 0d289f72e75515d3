"""Language identification by sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled texts. The weights are fitted on a bounded sample using
follow-the-regularised-leader (FTRL) with L1 and L2 penalties: in each epoch, shards train in parallel from the same
state and their updates are averaged. A holdout split of the sample is then used to calibrate the softmax temperature.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wakeline.llm.arrays import to_list_array, run_bounds, slice_batches, to_python_list
from wakeline.llm.frames import row_key, stored, sanitize_utf8
from wakeline.plans.evaluation import freeing_scratch

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 3
_FEATURE_BITS = 18
_NUM_FEATURES = 2**_FEATURE_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_CHARACTERS = 2**18
_CALIBRATION_MODULUS = 5
_MODEL_SCHEMA = pa.schema(
    {
        "languages": pa.list_(pa.string()),
        "idf": pa.list_(pa.float32()),
        "features": pa.list_(pa.int64()),
        "weights": pa.list_(pa.float32()),
        "temperature": pa.float64(),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. `sample_per_language` caps the documents used to fit the weights and temperature."""

    sample_per_language: int = 2000
    shards: int = 4
    epochs: int = 2
    learning_rate: float = 1.0
    smoothing: float = 0.05
    l1: float = 0.003
    l2: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Sparse classifier. `weights` has a row per entry of `features` and a column per language; the rest are zero."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a single Parquet row, so later corpora are scored consistently."""
        row = {**vars(self), "weights": self.weights.ravel()}
        spark.createDataFrame(pa.Table.from_pylist([row], _MODEL_SCHEMA)).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        row = spark.read.parquet(path).first()
        idf = np.array(row.idf, np.float32)
        features = np.array(row.features, np.int64)
        weights = np.array(row.weights, np.float32).reshape(
            len(features), len(row.languages)
        )
        return cls(tuple(row.languages), idf, features, weights, row.temperature)

    def logits(self, texts: pa.Array) -> np.ndarray:
        feature_to_row = np.full(_NUM_FEATURES, len(self.features), np.int32)
        feature_to_row[self.features] = np.arange(len(self.features))
        weights = np.pad(self.weights, ((0, 1), (0, 0)))
        logits = np.empty((len(texts), len(self.languages)))
        for i, text in enumerate(texts):
            features, values = _tf_idf(text.as_py(), self.idf)
            logits[i] = values @ weights.take(feature_to_row[features], axis=0)
        return logits

    def prediction(self, spark: SparkSession) -> Column:
        """Return a struct of `lang_pred` and its probability `score`, predicted from the untruncated `text` column.

        Texts that are null or have no letters get `und` and 0, as do all texts if the model has no languages.
        Ties go to the language that sorts first.
        """
        undetermined = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if not self.languages:
            return undetermined
        broadcast_model = spark.sparkContext.broadcast(self)

        @F.arrow_udf("struct<lang_pred: string, score: double>")
        def predict_language(texts: pa.Array) -> pa.Array:
            model = broadcast_model.value
            probs = np.exp(_log_softmax(model.logits(texts) / model.temperature))
            columns = [
                pa.array(model.languages).take(probs.argmax(axis=1)),
                pa.array(probs.max(axis=1)),
            ]
            return pa.StructArray.from_arrays(columns, ["lang_pred", "score"])

        return F.when(has_letter(), predict_language(sanitize_utf8())).otherwise(
            undetermined
        )


def train(docs: DataFrame, config: TrainingConfig = TrainingConfig()) -> LanguageModel:
    """Train on rows with a non-null `lang` and at least one letter in `text`. `doc_id` is only used for sampling.

    The model does not depend on how `docs` is partitioned. Its size is bounded by 2^18 weights per language.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & has_letter()).select(
        sanitize_utf8("lang"), sanitize_utf8(), row_key()
    )
    doc_counts = dict(labelled.groupBy("lang").count().collect())
    languages = tuple(sorted(doc_counts))
    if not languages:
        return LanguageModel(
            (),
            np.ones(_NUM_FEATURES, np.float32),
            np.empty(0, np.int64),
            np.empty((0, 0), np.float32),
        )
    idf = _inverse_document_frequencies(labelled, sum(doc_counts.values()))
    with freeing_scratch(docs.sparkSession):
        sample = stored(
            _stratified_sample(labelled, doc_counts, config.sample_per_language),
            "language-sample",
        )
        is_holdout = F.col("place") % _CALIBRATION_MODULUS == 0
        model = LanguageModel(
            languages, idf, *_fit(sample.filter(~is_holdout), languages, idf, config)
        )
        return replace(
            model, temperature=_calibrate_temperature(sample.filter(is_holdout), model)
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `doc_id`, `lang_pred` and `score` for every input row, regardless of its id. Only `text` is scored."""
    return docs.select(
        "doc_id", model.prediction(docs.sparkSession).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows of `docs`, unchanged, whose predicted language has a probability of at least `min_score`.

    If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(has_letter())
    return docs.filter(
        has_letter() & (model.prediction(docs.sparkSession)["score"] >= min_score)
    )


def has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


class FtrlState:
    """FTRL-Proximal optimiser state, from which the weights are computed in closed form."""

    def __init__(self, n_languages: int, config: TrainingConfig):
        self._training = config
        # Per feature and language: the adjusted gradient sum (z) and the sum of squared gradients (n).
        self.sums = np.zeros((_NUM_FEATURES, 2, n_languages), np.float32)

    def weights(self, sums: np.ndarray) -> np.ndarray:
        config = self._training
        grad_sum = sums[:, 0]
        sq_grad_sum = sums[:, 1]
        denominator = (
            config.smoothing + np.sqrt(sq_grad_sum)
        ) / config.learning_rate + config.l2
        return (np.clip(grad_sum, -config.l1, config.l1) - grad_sum) / denominator

    def learn(self, features: np.ndarray, values: np.ndarray, label: int) -> None:
        sums = self.sums[features]
        weights = self.weights(sums)
        error = np.exp(_log_softmax(values @ weights))
        error[label] -= 1
        gradient = np.outer(values, error)
        sq_grad_sum = sums[:, 1] + gradient**2
        sums[:, 0] += (
            gradient
            - (np.sqrt(sq_grad_sum) - np.sqrt(sums[:, 1]))
            / self._training.learning_rate
            * weights
        )
        sums[:, 1] = sq_grad_sum
        self.sums[features] = sums

    def touched(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the features seen so far and their accumulated sums."""
        features = np.flatnonzero(self.sums.any(axis=(1, 2)))
        return features, self.sums[features]


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed n-grams of the lower-cased, space-padded text and their counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    if len(code_points) <= _BLOCK_CHARACTERS:
        ngrams = np.sort(_hash_ngrams(code_points))
        bounds = run_bounds(ngrams)
        return ngrams[bounds[:-1]].astype(np.intp), np.diff(bounds)
    blocks = (
        _hash_ngrams(code_points[start:])
        for start in range(0, len(code_points), _BLOCK_CHARACTERS)
    )
    counts = sum(np.bincount(ngrams, minlength=_NUM_FEATURES) for ngrams in blocks)
    return np.flatnonzero(counts), counts[counts > 0]


def _hash_ngrams(code_points: np.ndarray) -> np.ndarray:
    """Return the feature indices of the n-grams that start in the first block of `code_points`."""
    hashes = [(code_points[:_BLOCK_CHARACTERS] + np.uint32(1)) * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        next_chars = code_points[offset : offset + _BLOCK_CHARACTERS]
        hashes.append((hashes[-1][: len(next_chars)] ^ next_chars) * _HASH_MULTIPLIER)
    return np.concatenate(hashes) >> np.uint32(32 - _FEATURE_BITS)


def _tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return features, values / np.sqrt(values @ values)


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _inverse_document_frequencies(labelled: DataFrame, n_documents: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(_NUM_FEATURES, np.int64)
        for batch in slice_batches(batches, "text"):
            for text in to_python_list(batch["text"]):
                doc_freqs[count_ngrams(text)[0]] += 1
        yield pa.record_batch(
            {
                "feature": np.flatnonzero(doc_freqs),
                "documents": doc_freqs[doc_freqs > 0],
            }
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature long, documents long"
    )
    totals = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_freqs = np.zeros(_NUM_FEATURES)
    doc_freqs[totals["feature"].to_numpy()] = totals["documents"].to_numpy()
    return (1 + np.log((1 + n_documents) / (1 + doc_freqs))).astype(np.float32)


def _stratified_sample(
    labelled: DataFrame, doc_counts: dict[str, int], per_language: int
) -> DataFrame:
    """Sample each language's lowest-hash documents, ranked as `place`. A hash cutoff limits how many are ranked."""
    fractions = F.create_map(
        *(
            F.lit(x)
            for lang, count in doc_counts.items()
            for x in (lang, 1.2 * per_language / count)
        )
    )
    candidates = labelled.filter(
        F.col("row_key") / 2.0**64 + 0.5 <= fractions[F.col("lang")]
    ).distinct()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("row_key"))
    return candidates.select("lang", "text", rank.alias("place")).filter(
        F.col("place") <= per_language
    )


def _fit(
    sample: DataFrame,
    languages: tuple[str, ...],
    idf: np.ndarray,
    config: TrainingConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model and return the features with non-zero weights, along with those weights."""
    shard_id = F.col("place") % config.shards
    shards = sample.repartitionById(config.shards, shard_id).sortWithinPartitions(
        "place", "lang"
    )
    state = FtrlState(len(languages), config)
    for _ in range(config.epochs):
        state = _run_epoch(shards, state, languages, idf, config)
    features, sums = state.touched()
    weights = state.weights(sums)
    return features[weights.any(axis=1)], weights[weights.any(axis=1)]


def _run_epoch(
    shards: DataFrame,
    initial_state: FtrlState,
    languages: tuple[str, ...],
    idf: np.ndarray,
    config: TrainingConfig,
) -> FtrlState:
    broadcast_state = shards.sparkSession.sparkContext.broadcast(
        (idf, *initial_state.touched())
    )

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        broadcast_idf, features, sums = broadcast_state.value
        state = FtrlState(len(languages), config)
        n_examples = 0
        state.sums[features] = sums
        for batch in slice_batches(batches, "text"):
            n_examples += len(batch)
            for lang, text in zip(
                to_python_list(batch["lang"]), to_python_list(batch["text"])
            ):
                state.learn(*_tf_idf(text, broadcast_idf), languages.index(lang))
        features, sums = state.touched()
        yield pa.record_batch(
            {
                "seen": [n_examples],
                "features": [features.tobytes()],
                "sums": [sums.tobytes()],
            }
        )

    results = shards.mapInArrow(
        train_shard, "seen long, features binary, sums binary"
    ).collect()
    averaged_state = FtrlState(len(languages), config)
    total_examples = max(1, sum(result.seen for result in results))
    for result in results:
        sums = np.frombuffer(result.sums, np.float32).reshape(-1, 2, len(languages))
        averaged_state.sums[np.frombuffer(result.features, np.int64)] += sums * (
            result.seen / total_examples
        )
    return averaged_state


def _calibrate_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises cross-entropy on the holdout set, or 1 if the set is empty."""
    broadcast_model = holdout.sparkSession.sparkContext.broadcast(model)
    n_languages = len(model.languages)

    @F.arrow_udf("array<double>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        return to_list_array(
            broadcast_model.value.logits(texts).ravel(),
            np.arange(len(texts) + 1) * n_languages,
        )

    scored = holdout.select("lang", compute_logits("text").alias("logits")).collect()
    if not scored:
        return 1.0
    logits = np.array([row.logits for row in scored])
    # Apply label smoothing of 1 / (n + 2); otherwise a perfectly classified sample would push the temperature to zero.
    eps = 1 / (len(scored) + 2)
    targets = (
        np.eye(n_languages)[[model.languages.index(row.lang) for row in scored]]
        * (1 - eps)
        + eps / n_languages
    )
    return float(
        min(
            np.geomspace(0.02, 20, 241),
            key=lambda t: -(targets * _log_softmax(logits / t)).sum(),
        )
    )
