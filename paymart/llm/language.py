"""Language identification by averaged embeddings of hashed subwords and a linear softmax, with calibrated rejection."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paymart.llm.arrays import list_sums, numbers, whole
from paymart.llm.corpus import deterministic_uniform
from paymart.llm.words import text_bytes, text_slices
from paymart.operators.skew import skew_join
from paymart.sources.workspace import scratch_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

SUBWORD_BYTES = (2, 3, 4)
BUCKET_BITS = 18
EMBEDDING_DIM = 16

# A text of which training has met less than this share of subwords loses score in proportion.
FAMILIAR_SHARE = 0.5

_LETTER_PATTERN = r"\p{L}"
_SPACE = 0x20
_POSITIONS_PER_BATCH = 1 << 15

# Maps the ASCII bytes that are no letters to a space, and every other byte to itself.
_LETTERS_ONLY = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


def hash_subwords(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each subword, by length and position, and the bounds of each text's positions.

    A subword is a few bytes of a lower-cased word with a space on either side. Bucket 0 means that none starts there.
    """
    spaced, bounds = text_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.fill_null("")), "", " ")
    )
    data = np.concatenate([_LETTERS_ONLY.take(spaced), np.full(4, _SPACE, np.uint8)])
    size, solid = len(spaced), data != _SPACE
    fours = np.ndarray(size, "<u4", data, strides=(1,)).copy()
    buckets = np.empty((len(SUBWORD_BYTES), size), np.uint32)
    for row, length in zip(buckets, SUBWORD_BYTES, strict=True):
        in_word = solid[:size] | solid[1 : size + 1]
        for inner in range(1, length - 1):
            in_word &= solid[inner : size + inner]
        hashed = (fours & np.uint32((1 << 8 * length) - 1)) * np.uint32(0x9E3779B1) >> (
            32 - BUCKET_BITS
        )
        np.multiply(np.maximum(hashed, 1), in_word, out=row)
    return buckets, bounds


def pack_bucket_counts(texts: pa.Array) -> list[bytes]:
    """The distinct buckets of each whole text and their counts, in about two bytes for each.

    The gaps between the buckets and the counts are mostly small, so they are compressed byte plane by byte plane.
    """
    packed = []
    for buckets, bounds in (hash_subwords(texts[rows]) for rows in text_slices(texts)):
        for own in np.split(buckets, bounds[1:-1], axis=1):
            distinct, counts = np.unique(own[own != 0], return_counts=True)
            values = np.concatenate([np.diff(distinct, prepend=0), counts]).astype(
                "<u4"
            )
            packed.append(
                zstandard.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes())
            )
    return packed


def unpacked_counts(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The buckets and counts of one text of `packed_counts`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    gaps, counts = np.frombuffer(planes.T.tobytes(), "<u4").reshape(2, -1)
    return np.cumsum(gaps, dtype=np.int64), counts


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass(frozen=True)
class LanguageModel:
    """An embedding for each bucket, whether training has `seen` it, and softmax weights for each language.

    The logits of a text of n subwords are multiplied by ``sharpness * n / (n + half_length)``. This temperature, fitted
    on passages that training did not see, makes the score the chance of being right for short and long texts alike.
    """

    languages: tuple[str, ...]
    embeddings: np.ndarray
    weights: np.ndarray
    seen: np.ndarray
    sharpness: float = 1.0
    half_length: float = 1.0

    def folded(self) -> "LanguageModel":
        """The same model with the weights multiplied into the embeddings, if that makes these narrower."""
        if len(self.languages) >= self.embeddings.shape[1]:
            return self
        return replace(
            self,
            embeddings=self.embeddings @ self.weights,
            weights=np.eye(len(self.languages)),
        )

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The uncalibrated logits of each whole text, its number of subwords, and the share of them that were seen."""
        buckets, bounds = hash_subwords(texts)
        sums = np.zeros((len(texts), self.embeddings.shape[1]))
        for start in range(0, buckets.shape[1], _POSITIONS_PER_BATCH):
            vectors = self.embeddings.take(
                buckets[:, start : start + _POSITIONS_PER_BATCH], axis=0
            ).sum(axis=0)
            sums += list_sums(
                vectors, np.clip(bounds - start, 0, len(vectors)), np.float64
            )
        sizes = list_sums((buckets != 0).sum(axis=0, dtype=np.uint8), bounds)
        familiar = list_sums(
            self.seen.take(buckets).sum(axis=0, dtype=np.uint8), bounds
        )
        return (
            sums / np.maximum(sizes, 1)[:, None] @ self.weights,
            sizes,
            familiar / np.maximum(sizes, 1),
        )

    def probabilities(self, logits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The calibrated probability of each language."""
        return _softmax(
            logits * (self.sharpness * sizes / (sizes + self.half_length))[:, None]
        )

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest language of each text, the first by name if several are, and its probability.

        A softmax only weighs the known languages against each other, so it is scaled down for an unfamiliar text.
        """
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        logits, sizes, familiar = self.logits(texts)
        chances = (
            self.probabilities(logits, sizes)
            * np.clip(familiar / FAMILIAR_SHARE, 0.01, 1)[:, None]
        )
        lettered = numbers(
            pc.match_substring_regex(texts, _LETTER_PATTERN).fill_null(False)
        )
        likeliest = np.array(self.languages)[chances.argmax(axis=1)]
        return (
            np.where(lettered, likeliest, UNDETERMINED),
            chances.max(axis=1).round(9) * lettered,
        )


@dataclass(frozen=True)
class TrainingConfig:
    """How the classifier is fitted.

    It learns from a bounded sample: at most `max_documents` distinct labelled texts, about equally many for each
    language, and no more than whose packed subword counts fit `max_bytes`. Each text is an example as a whole. So
    that short texts are recognised too, `passages` passages of up to `passage_chars` characters from anywhere within
    it are further examples. A `calibration_share` of the texts is kept out, and its passages set the temperature.
    """

    max_documents: int = 6_000
    max_bytes: int = 32 << 20
    passages: int = 2
    passage_chars: int = 512
    calibration_share: float = 0.2
    steps: int = 20_000
    learning_rate: float = 1.0
    seed: int = 0


def _sample_examples(docs: DataFrame, training: TrainingConfig) -> pa.Table:
    """The sample in the order of its `draw`: each text's `lang`, its `whole` counts and a few `passages`.

    Tasks count the subwords, so no whole text is collected.
    """

    @F.arrow_udf("binary")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                pa.array(pack_bucket_counts(texts[rows]), pa.binary())
                for rows in text_slices(texts)
            )

    def passage(number: int) -> Column:
        by_length, by_start = (
            deterministic_uniform("text", F.lit(number), seed=training.seed + step)
            for step in (1, 2)
        )
        length = F.pow(float(training.passage_chars), 0.3 + 0.7 * by_length)
        start = F.greatest(F.length("text") - length, F.lit(0)) * by_start
        return F.substring("text", start.cast("int") + 1, length.cast("int"))

    labelled = docs.select("text", "lang").where(
        F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN)
    )
    with scratch_tables(docs.sparkSession) as written:
        sizes = written(labelled.groupBy("lang").count())
        if (languages := sizes.count()) > MAX_LANGUAGES:
            raise ValueError(
                f"the column lang has {languages} values; a model can have {MAX_LANGUAGES}"
            )
        draw = deterministic_uniform("text", seed=training.seed) * F.col("count")
        drawn = skew_join(labelled, sizes, ["lang"], "inner", "text").withColumn(
            "draw", draw
        )
        drawn = drawn.where(
            F.col("draw") < training.max_documents / max(languages, 1)
        ).distinct()
        passages = (
            F.array(*map(passage, range(1, training.passages + 1)))
            .cast("array<string>")
            .alias("passages")
        )
        calibrates = (
            deterministic_uniform("text", seed=training.seed + 3)
            < training.calibration_share
        ).alias("calibrates")
        examples = written(
            drawn.select(
                "draw", "lang", counted("text").alias("whole"), passages, calibrates
            )
        )

        sized = examples.select(
            "draw", "lang", F.length("whole").alias("size")
        ).orderBy("draw", "lang")
        first = sized.limit(training.max_documents).toArrow()
        draws = numbers(first["draw"])[
            np.cumsum(numbers(first["size"])) <= training.max_bytes
        ]
        taken = examples.where(F.col("draw") <= float(draws.max(initial=-1))).toArrow()
        return taken.sort_by([("draw", "ascending"), ("lang", "ascending")])[
            : len(draws)
        ]


def apply_sgd_step(
    model: LanguageModel,
    buckets: np.ndarray,
    shares: np.ndarray,
    label: int,
    rate: float,
) -> None:
    """One step of gradient descent on the cross-entropy, in place, for a text with these `shares` of its `buckets`."""
    vectors = model.embeddings.take(buckets, axis=0)
    mean = shares @ vectors
    error = rate * _softmax(mean @ model.weights)
    error[label] -= rate
    model.embeddings[buckets] = vectors - np.outer(shares, model.weights @ error)
    model.weights[:] -= np.outer(mean, error)


def _fit_model(
    counted: list[bytes],
    labels: np.ndarray,
    languages: list[str],
    training: TrainingConfig,
) -> LanguageModel:
    """Stochastic gradient descent, one example at a time, at a rate that falls to zero."""
    random = np.random.default_rng(training.seed)
    # Subwords that training never meets keep a zero embedding, and so speak for no language.
    embeddings = np.zeros((1 << BUCKET_BITS, EMBEDDING_DIM), np.float32)
    seen = np.zeros(1 << BUCKET_BITS, bool)
    for packed in counted:
        seen[unpacked_counts(packed)[0]] = True
    weights = random.normal(size=(EMBEDDING_DIM, len(languages))).astype(np.float32)
    model = LanguageModel(tuple(languages), embeddings, weights, seen)
    order = random.integers(len(labels), size=training.steps) if len(labels) else []
    for example, rate in zip(
        order,
        np.linspace(training.learning_rate, 0, len(order), dtype=np.float32),
        strict=True,
    ):
        buckets, counts = unpacked_counts(counted[example])
        apply_sgd_step(
            model,
            buckets,
            (counts / counts.sum()).astype(np.float32),
            labels[example],
            rate,
        )
    return model


def _calibrate_model(
    model: LanguageModel, passages: pa.Array, labels: np.ndarray
) -> LanguageModel:
    """The model with the temperature under which the labels are likeliest, smoothed as in Platt scaling."""
    if not len(labels):
        return model
    logits, sizes, _ = model.logits(passages)
    classes = len(model.languages)
    wanted = (np.eye(classes)[labels] * len(labels) + 1) / (len(labels) + classes)
    candidates = (
        replace(model, sharpness=float(sharpness), half_length=float(half_length))
        for sharpness in np.geomspace(1 / 8, 8, 19)
        for half_length in np.geomspace(1, 1024, 11)
    )
    return max(
        candidates,
        key=lambda each: (
            wanted * np.log(each.probabilities(logits, sizes) + 1e-12)
        ).sum(),
    )


def train_language_model(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Learn from the `text` and `lang` of `docs`. Rows without a label or without a letter are left out."""
    sample = _sample_examples(docs, training)
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), str), return_inverse=True
    )
    calibrates = numbers(sample["calibrates"])
    # A language with so few texts that all were drawn for calibration is trained on them instead.
    calibrates = calibrates & np.isin(labels, labels[~calibrates])

    def passages(chosen: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        return whole(sample["passages"]).filter(chosen).flatten(), np.repeat(
            labels[chosen], training.passages
        )

    short, short_labels = passages(~calibrates)
    counted = pack_bucket_counts(short) + [
        sample["whole"][row].as_py() for row in np.flatnonzero(~calibrates)
    ]
    model = _fit_model(
        counted,
        np.concatenate([short_labels, labels[~calibrates]]),
        languages.tolist(),
        training,
    )
    return _calibrate_model(model, *passages(calibrates))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.6
) -> DataFrame:
    """`docs` with `lang_pred`, its calibrated probability `score`, and `rejected`: whether that is below `min_score`.

    Only the text is looked at, and all of it. One that is null or has no letter is ``und`` with a score of 0, as is
    every text if the model had nothing to learn from. One in a script that training never met is rejected, even by a
    model of a single language. Each row is judged on its own, so repeated rows and nulls elsewhere do not matter.
    Other columns stay, but any with one of the three names is replaced, and an empty table gives an empty one.
    """
    model = model.folded()

    @F.arrow_udf("lang_pred string, score double")
    def prediction(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts):
                yield pa.StructArray.from_arrays(
                    model.predict(texts[rows]), ["lang_pred", "score"]
                )

    # Otherwise a filter on the verdict would be pushed below the prediction, and run a copy of it.
    predicted = docs.withColumn("lang_pred", prediction.asNondeterministic()("text"))
    language = F.col("lang_pred.lang_pred")
    score = F.col("lang_pred.score")
    return predicted.withColumns(
        {"lang_pred": language, "score": score, "rejected": score < min_score}
    )
