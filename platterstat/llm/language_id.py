"""Language of a text: first its family, then the language within the family.

A linear support vector machine per family tells families apart. Within a
family, where languages resemble each other, one machine for each pair of
languages votes. Features are hashed runs of three bytes over the whole text.

The machines are fitted on the driver to a sample of labelled texts, of
``SAMPLE_ROWS`` at most and shared out evenly over the languages. Predictions run
in the tasks; the model's size depends on the number of languages only.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StringType, StructField, StructType

from platterstat.llm.words import raw_texts

#: Family of each language code; any other code is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "turkic": ["az", "kk", "tr", "uz"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
}
FEATURES = 1 << 12
SAMPLE_ROWS = 4_000
UNKNOWN = "und"


def features(text: bytes) -> np.ndarray:
    """Square roots of the shares of hashed three-byte runs; a unit vector."""
    codes = np.frombuffer(b" " + text.lower() + b"  ", np.uint8).astype(np.uint32)
    runs = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * np.uint32(2654435761) >> np.uint32(20)
    return np.sqrt(np.bincount(runs, minlength=FEATURES) / len(runs)).astype(np.float32)


@F.arrow_udf(BinaryType())
def _features(texts: pa.Array) -> pa.Array:
    return pa.array([features(text).tobytes() for text in raw_texts(texts)], pa.binary())


def fit_machine(rows: np.ndarray, positive: np.ndarray, steps: int = 100, penalty: float = 1e-4) -> np.ndarray:
    """Weights and bias of a linear machine with squared hinge loss, classes weighted evenly."""
    rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
    side = np.where(positive, 1, -1).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    weights = ahead = np.zeros(rows.shape[1], np.float32)
    for step in range(steps):
        short = np.maximum(0, 1 - side * (rows @ ahead))
        gradient = np.float32(penalty) * ahead - 2 * ((share * side * short) @ rows)
        # The loss's curvature is at most 2 * 2, since rows have squared length 2.
        new = ahead - gradient / 4
        ahead = new + np.float32(step / (step + 3)) * (new - weights)
        weights = new
    return weights


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
        sample_rows: int = SAMPLE_ROWS) -> dict:
    """The model: its families, with their machines and those of their languages.

    Rows without a text or language teach nothing. The sample has ``sample_rows``
    different texts at most, but one of each language at least. It depends on the
    texts alone, not on how the rows are stored or how often a text is repeated.
    """
    usable = labelled.where(F.col(text_col).rlike(r"\p{L}") & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    hashed = usable.withColumn("hash", F.xxhash64("text"))
    n_langs = usable.agg(F.count_distinct("lang")).first()[0]
    if not n_langs:
        return {"families": [], "machines": np.empty((0, FEATURES + 1)), "languages": {}}
    # The texts with the lowest hashes of each language; copies count once.
    lowest = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    last = hashed.select("lang", "hash").distinct().withColumn("n", lowest).where(
        F.col("n") <= max(1, sample_rows // n_langs)).groupBy("lang").agg(F.max("hash").alias("last")).collect()
    last_of = F.create_map(*(F.lit(value) for row in last for value in row))
    sample = hashed.where(F.col("hash") <= last_of[F.col("lang")]).groupBy("lang", "hash").agg(F.first("text").alias("text"))
    # Features instead of texts go to the driver: a text may be of any length.
    table = sample.select("lang", _features("text").alias("features")).toArrow()
    rows = np.frombuffer(b"".join(table.column("features").to_pylist()), np.float32).reshape(-1, FEATURES)
    langs = np.array(table.column("lang").to_pylist())
    family_of = {lang: family for family, members in FAMILIES.items() for lang in members}
    members: dict[str, list[str]] = {}
    for lang in sorted(set(langs.tolist())):
        members.setdefault(family_of.get(lang, lang), []).append(lang)
    names = sorted(members)
    return {"families": names,
            "machines": np.stack([fit_machine(rows, np.isin(langs, members[name])) for name in names]),
            "languages": {name: (members[name], [
                (a, b, fit_machine(rows[np.isin(langs, [a, b])], langs[np.isin(langs, [a, b])] == a))
                for a, b in combinations(members[name], 2)]) for name in names}}


def predict(text: bytes, model: dict) -> tuple[str, float]:
    """The language, and the share of confidence (0 to 1) in family and votes."""
    row = np.append(features(text), 1)
    margins = 4 * (model["machines"] @ row)
    trust = np.exp(margins - margins.max())
    family = int(margins.argmax())
    score = float(trust[family] / trust.sum())
    members, machines = model["languages"][model["families"][family]]
    votes = dict.fromkeys(members, 0.0)
    for a, b, weights in machines:
        first = 1 / (1 + np.exp(-4 * float(weights @ row)))
        votes[a] += first
        votes[b] += 1 - first
    best = max(votes, key=votes.get)
    return best, score * (votes[best] / len(machines) * len(members) / 2 if machines else 1.0)


_PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


def identify(docs: DataFrame, model: dict, text_col: str = "text") -> Column:
    """A struct column ``lang, score`` for ``docs``. A text that is null or has
    no letter is ``und`` with score 0, as is any text if the model is empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(_PREDICTION)
    def predicted(texts: pa.Array) -> pa.Array:
        found = [predict(text, shared.value) for text in raw_texts(texts)]
        return pa.StructArray.from_arrays([pa.array([lang for lang, _ in found], pa.string()),
                                           pa.array([min(1.0, score) for _, score in found], pa.float64())],
                                          ["lang", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model["families"]:
        return unknown
    return F.when(F.col(text_col).rlike(r"\p{L}"), predicted(F.col(text_col))).otherwise(unknown)
