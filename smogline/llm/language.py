"""Language identification in two steps: first the family, then, within it,
one linear support vector machine for each pair of languages.

A text is described by how often each hashed three-byte sequence occurs in it,
letters only, so one pass over the bytes scores all classifiers.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smogline.llm.common import in_pieces

# Families of languages by ISO 639-1 code.  One that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "fy", "is", "lb", "nb", "nl", "nn", "no", "sv", "yi"),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "ky", "tr", "tt", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "si", "ur"),
    "semitic": ("am", "ar", "he", "mt"),
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages}
UNKNOWN = "und"

BUCKETS = 1 << 13
# The most labelled texts that training reads for each language.
TEXTS_PER_LANGUAGE = 250

# Digits, punctuation and white space all count as a gap between words.
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every three-byte sequence of the texts, and where each text's begin."""
    parts = [b" " + t.lower().encode().translate(_LETTERS) + b"  " for t in texts]
    data = np.frombuffer(b"".join(parts), np.uint8).astype(np.uint32)
    code = data[:-2] | data[1:-1] << 8 | data[2:] << 16
    bucket = (code * np.uint32(2_654_435_761)) >> np.uint32(32 - 13)
    bucket[code == 0x202020] = BUCKETS  # a long gap says nothing
    return bucket, np.cumsum([0, *[len(p) for p in parts[:-1]]])


@dataclass
class LanguageModel:
    """Column k of ``weights`` scores ``tasks[k]``: a family against all
    others, or a pair of languages, above zero for the first of the two."""

    families: dict[str, list[str]]
    tasks: list[tuple[str, str | None]]
    weights: np.ndarray
    offsets: np.ndarray

    def margins(self, texts: list[str]) -> np.ndarray:
        """Mean weight of a text's sequences, for each task.  Long texts are
        summed up piece by piece, so memory doesn't grow with them."""
        total, size = np.zeros((len(texts), len(self.tasks))), np.zeros(len(texts))
        for owners, pieces in in_pieces(texts):
            bucket, begins = _grams(pieces)
            np.add.at(size, owners, np.add.reduceat((bucket < BUCKETS).astype(np.int64), begins))
            for k, w in enumerate(self.weights):
                np.add.at(total[:, k], owners, np.add.reduceat(w[bucket], begins))
        return total / np.maximum(size, 1)[:, None] + self.offsets

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        if not texts:
            return [], np.zeros(0)
        margin = self.margins(texts)
        column = {t: margin[:, k] for k, t in enumerate(self.tasks)}
        names = list(self.families)
        by_family = np.stack([column.get((f, None), np.zeros(len(texts))) for f in names], axis=1)
        family = by_family.argmax(axis=1)
        found = np.empty(len(texts), object)
        score = np.ones(len(texts))
        if len(names) > 1:
            ranked = np.sort(by_family, axis=1)
            score *= _confidence(ranked[:, -1] - ranked[:, -2])
        for k, name in enumerate(names):
            rows, languages = np.flatnonzero(family == k), self.families[name]
            votes = np.zeros((len(rows), len(languages)))
            for a, b in combinations(range(len(languages)), 2):
                sure = _confidence(2 * column[languages[a], languages[b]][rows])
                votes[:, a] += sure
                votes[:, b] += 1 - sure
            best = votes.argmax(axis=1)
            found[rows] = np.array(languages, object)[best]
            if len(languages) > 1:
                score[rows] *= votes.max(axis=1) / (len(languages) - 1)
        return found.tolist(), score


def _confidence(distance: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(2 * distance, -30, 30)))


def _support_vectors(x: np.ndarray, y: np.ndarray, cost: float = 20.0, steps: int = 400) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, by accelerated gradient steps;
    both sides weigh the same, however many texts each has.  The steps run on
    the weights of the texts, of which there are fewer than of sequences."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    products = (x @ x.T).astype(np.float64) + 0.01  # with a constant of 0.1 in every text
    largest = np.ones(len(x))
    for _ in range(20):
        largest = products @ (largest / np.linalg.norm(largest))
    step = 1 / (1 + 2.2 * cost * share.max() * np.linalg.norm(largest))
    w = v = np.zeros(len(x))
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (products @ v))
        after = v - step * (v - 2 * cost * share * slack * y)
        v = after + k / (k + 3) * (after - w)
        w = after
    return x.T @ w, float(0.01 * w.sum())


def learn(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit the classifiers on a table (text, lang).  Each language gives at most
    ``texts_per_language`` texts, picked by their hash; rows without a language
    or a letter are left out."""
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy("pick")
    picked = (
        usable.select("lang", F.xxhash64("text").alias("pick"))
        .distinct()
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= texts_per_language)
        .select("lang", "pick")
    )  # languages times texts_per_language rows at most
    sample = usable.withColumn("pick", F.xxhash64("text")).join(F.broadcast(picked), ["lang", "pick"]).dropDuplicates(["lang", "pick"])

    def describe(batches):
        for batch in batches:
            bucket, begins = _grams(batch["text"].tolist())
            ends = [*begins[1:], len(bucket)]
            counts = [np.bincount(bucket[a:b], minlength=BUCKETS + 1)[:BUCKETS] for a, b in zip(begins, ends)]
            batch["counts"] = [(c / max(1, c.sum())).astype(np.float32).tobytes() for c in counts]
            yield batch[["lang", "pick", "counts"]]

    rows = sorted(sample.select("lang", "pick", "text").mapInPandas(describe, "lang string, pick long, counts binary").collect())
    languages = np.array([r.lang for r in rows], object)
    if not rows:
        return LanguageModel({}, [], np.zeros((0, BUCKETS + 1)), np.zeros(0))
    x = np.empty((len(rows), BUCKETS), np.float32)
    for k in reversed(range(len(rows))):  # one copy of the sample at a time
        x[k] = np.frombuffer(rows.pop().counts, np.float32)
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-5)  # frequent sequences would drown the rest
    x *= scale
    families: dict[str, list[str]] = {}
    for language in sorted(set(languages)):
        families.setdefault(FAMILY_OF.get(language, language), []).append(language)
    tasks: list[tuple[str, str | None]] = [(f, None) for f in families] if len(families) > 1 else []
    tasks += [pair for members in families.values() for pair in combinations(members, 2)]
    weights, offsets = np.zeros((len(tasks), BUCKETS + 1), np.float32), np.zeros(len(tasks))
    for k, (first, second) in enumerate(tasks):
        ours = np.isin(languages, families[first] if second is None else [first])
        rows_used = slice(None) if second is None else ours | (languages == second)
        w, offsets[k] = _support_vectors(x[rows_used], np.where(ours[rows_used], 1.0, -1.0))
        weights[k, :BUCKETS] = w * scale
    return LanguageModel(families, tasks, weights, offsets)


def language(text: Column, model: LanguageModel) -> Column:
    """struct(lang, score): the language and how sure it is, 0 to 1.  ``und``
    with score 0 for a null text, one without a letter, or an untrained model."""

    @F.arrow_udf("struct<lang: string, score: double>")
    def found(texts: pa.Array) -> pa.Array:
        languages, score = model.predict(texts.fill_null("").to_pylist()) if model.families else ([None] * len(texts), np.zeros(len(texts)))
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(score, pa.float64())], ["lang", "score"])

    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.families))
    return F.when(readable, found(text)).otherwise(F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score")))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by their id, never trains the model."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))
