"""Language identification in two steps: the family first, then the language within it."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.batches import byte_slices, lower_case

# ISO 639-1 codes by language family; a code that isn't listed is a family of its own.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af lb fy yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "baltic": "lt lv",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk tt",
    "indo-aryan": "hi ur bn pa gu mr ne",
    "semitic": "ar he mt am",
    "celtic": "ga gd cy br",
}
FAMILY = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

FEATURES = 1 << 13
# Documents of each language that the model is fitted on, and the characters read of each.
SAMPLE, SAMPLE_CHARS = 400, 20_000

# Bytes as the features see them: all ASCII but letters as a space.
SEEN = np.array([b if b > 127 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text: how often each hashed triple of bytes occurs, scaled to unit length."""
    n, size = len(offsets) - 1, len(data)
    out = np.zeros((n, FEATURES))
    if size:
        seen = SEEN[lower_case(data)]
        wide = np.full(size + 2, 32, np.uint32)
        wide[1:-1] = seen
        code = (wide[:-2] << 16 | wide[1:-1] << 8 | wide[2:]) * np.uint32(0x9E3779B1) >> np.uint32(19)
        code[(wide[1:-1] == 32) & (wide[:-2] == 32)] = 0
        row = np.repeat(np.arange(n) * FEATURES, np.diff(offsets))
        out = np.bincount(row + code, minlength=n * FEATURES).reshape(n, FEATURES).astype(np.float64)
        out[:, 0] = 0  # runs of spaces
    return out / np.maximum(np.sqrt((out * out).sum(axis=1, keepdims=True)), 1)


def separate(x: np.ndarray, y: np.ndarray, rounds: int = 300, cost: float = 30.0) -> np.ndarray:
    """Weights (bias last) of a linear support vector machine for labels -1 and 1, by descent on the squared hinge."""
    x = np.hstack([x, np.ones((len(x), 1))])
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))
    w, last = np.zeros(x.shape[1]), np.zeros(x.shape[1])
    step = 1 / (1 + 2 * 2 * cost)
    for k in range(rounds):
        ahead = w + k / (k + 3) * (w - last)
        slack = np.maximum(0, 1 - y * (x @ ahead))
        last, w = w, ahead - step * (ahead - 2 * cost * ((share * slack * y) @ x))
    return w


class LanguageModel:
    """Pairs of classes, each with a linear machine: between families, then within each family."""

    def __init__(self, x: np.ndarray, langs: list[str]):
        langs = np.array(langs, dtype=object)
        families = np.array([FAMILY.get(v, v) for v in langs], dtype=object)
        self.groups = {"": sorted(set(families))} | {f: sorted(set(langs[families == f])) for f in sorted(set(families))}
        self.machines: dict[str, list[tuple[int, int]]] = {}
        weights = [np.zeros(FEATURES + 1)]
        self.columns: dict[str, list[int]] = {}
        for group, names in self.groups.items():
            of = langs if group else families
            self.machines[group] = list(combinations(range(len(names)), 2))
            self.columns[group] = []
            for a, b in self.machines[group]:
                rows = (of == names[a]) | (of == names[b])
                self.columns[group].append(len(weights))
                weights.append(separate(x[rows], np.where(of[rows] == names[a], 1.0, -1.0)))
        self.weights = np.array(weights).T

    def _vote(self, group: str, margins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class with most votes (then the largest margins), and how sure that is."""
        names = self.groups[group]
        votes, least = np.zeros((len(margins), len(names))), np.full((len(margins), len(names)), np.inf)
        for (a, b), k in zip(self.machines[group], self.columns[group], strict=True):
            m = margins[:, k]
            votes[:, a] += (m >= 0) + np.tanh(m) / 1e3
            votes[:, b] += (m < 0) - np.tanh(m) / 1e3
            least[:, a], least[:, b] = np.minimum(least[:, a], m), np.minimum(least[:, b], -m)
        best = votes.argmax(axis=1)
        return best, np.clip((1 + least[np.arange(len(best)), best]) / 2, 0, 1)

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each row's language and a score from 0 to 1."""
        margins = x @ self.weights[:-1] + self.weights[-1]
        family, score = self._vote("", margins)
        found = np.empty(len(x), dtype=object)
        for k, name in enumerate(self.groups[""]):
            rows = np.flatnonzero(family == k)
            if len(rows):
                lang, sure = self._vote(name, margins[rows])
                found[rows] = np.array(self.groups[name], dtype=object)[lang]
                score[rows] = np.minimum(score[rows], sure)
        return found, score


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, by their ids, that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(docs: DataFrame) -> LanguageModel | None:
    """Fit on about SAMPLE documents of each language, chosen by a hash of id and text; None without labels.

    However many rows share id and text, at most 2 * SAMPLE of a language are taken.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.element_at(F.create_map(*(F.lit(v) for k, n in counts.items() for v in (k, min(1.0, SAMPLE / n)))), F.col("lang"))
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30))
    chosen = known.where(place < share * (1 << 30)).select("lang", F.substring("text", 1, SAMPLE_CHARS).alias("text"), place.alias("place"))
    chosen = chosen.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("place", "text"))).where(F.col("n") <= 2 * SAMPLE)
    rows = sorted(map(tuple, chosen.select("lang", "text").collect()))
    x = np.vstack([features(d, o) for _, _, d, o in byte_slices(pa.array([t for _, t in rows], pa.string()))]) if rows else None
    return LanguageModel(x, [v for v, _ in rows]) if rows else None


def identify(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents with ``lang_pred`` and ``score``; ``und`` and 0 without a letter or a model.

    Only the text is read. Other columns, nulls included, pass through.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            lang, score = [], []
            for lo, hi, data, offsets in byte_slices(texts):
                got, sure = model.predict(features(data, offsets)) if model else (np.full(hi - lo, "und", object), np.zeros(hi - lo))
                for k, t in enumerate(texts[lo:hi]):
                    if not any(map(str.isalpha, t.as_py() or "")):
                        got[k], sure[k] = "und", 0.0
                lang += got.tolist()
                score += sure.tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(lang, pa.string()), pa.array(score, pa.float64())], [*batch.schema.names, "lang_pred", "score"])

    docs = docs.drop("lang_pred", "score")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, lang_pred string, score double")


def predictions(docs: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) of every document, by a model trained on the others."""
    return identify(docs.select("doc_id", "text"), train(docs)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"
    )
