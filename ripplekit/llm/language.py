"""Language identification in two steps: family first, then the language in it.

A text becomes the frequencies of its letter trigrams. Linear support vector
machines, one for each pair of classes, vote for a family and then for one of
its languages. The models learn from a bounded sample of labelled documents;
prediction reads whole texts.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplekit.llm.texts import bounded_slices, identified_texts, text_strings
from ripplekit.session import ship_package

FEATURES = 4096
SAMPLE = 3_000
MOST_LANGUAGES = 200
STEPS = 150
UNDETERMINED = "und"
# From this score on, a prediction outweighs a document's own label.
SURE = 0.9
FAMILIES = {
    "germanic": "af da de en is nb nl nn no sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa ur",
    "turkic": "az kk ky tr uz",
    "uralic": "et fi hu",
}
FAMILY_OF = {language: family for family, languages in FAMILIES.items() for language in languages.split()}


def trigrams(text: str) -> np.ndarray:
    """Numbers of the letter trigrams of a text's words, within ``FEATURES``."""
    letters = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    # ASCII marks and digits separate words; bytes of other letters stay.
    codes = np.where((letters >= 97) & (letters <= 122) | (letters >= 128), letters, 32).astype(np.uint32)
    joined = codes[:-2] << np.uint32(16) | codes[1:-1] << np.uint32(8) | codes[2:]
    joined = joined[(codes[1:-1] != 32)]
    return (joined * np.uint32(2654435761)) >> np.uint32(20)


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def frequencies(text: str) -> np.ndarray:
    counts = np.sqrt(np.bincount(trigrams(text), minlength=FEATURES)[:FEATURES])
    return (counts / max(np.linalg.norm(counts), 1e-9)).astype(np.float32)


class PairwiseModel:
    """One linear support vector machine for each two classes; the most votes win."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray):
        self.classes = sorted(set(labels.tolist()))
        self.pairs = list(combinations(range(len(self.classes)), 2))
        self.weights = np.zeros((len(self.pairs), FEATURES + 1), np.float32)
        for n, (a, b) in enumerate(self.pairs):
            own = (labels == self.classes[a]) | (labels == self.classes[b])
            self.weights[n] = self._fit(rows[own], np.where(labels[own] == self.classes[a], 1.0, -1.0))

    @staticmethod
    def _fit(rows: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Accelerated gradient descent on the squared hinge loss, both classes weighing the same."""
        rows = np.hstack([rows, np.ones((len(rows), 1), np.float32)])
        signs = signs.astype(np.float32)
        share = np.where(signs > 0, 0.5 / (signs > 0).sum(), 0.5 / (signs < 0).sum()).astype(np.float32)
        weights = ahead = np.zeros(rows.shape[1], np.float32)
        for step in range(STEPS):
            slack = np.maximum(0, 1 - signs * (rows @ ahead))
            moved = ahead - 0.25 * (1e-4 * ahead - 2 * (share * signs * slack) @ rows)
            ahead = moved + np.float32(step / (step + 3)) * (moved - weights)
            weights = moved
        return weights

    def predict(self, row: np.ndarray) -> tuple[str, float]:
        """The class, and how clearly its closest rival lost (0.5 to 1)."""
        if not self.pairs:
            return self.classes[0], 1.0
        margins = self.weights[:, :-1] @ row + self.weights[:, -1]
        votes, total = np.zeros((2, len(self.classes)))
        for (a, b), margin in zip(self.pairs, margins):
            votes[a if margin > 0 else b] += 1
            total[a] += margin
            total[b] -= margin
        best = max(range(len(self.classes)), key=lambda c: (votes[c], total[c]))
        closest = min((m if a == best else -m) for (a, b), m in zip(self.pairs, margins) if best in (a, b))
        return self.classes[best], float(1 / (1 + np.exp(-4 * max(closest, 0.0))))


class LanguageModel:
    """A family model, and one for the languages of each family. Without a sample it knows none."""

    def __init__(self, rows: np.ndarray, languages: list[str]):
        self.known = set(languages)
        labels = np.array(languages, object)
        family = np.array([FAMILY_OF.get(language, language) for language in languages], object)
        self.families = PairwiseModel(rows, family) if languages else None
        self.languages = {f: PairwiseModel(rows[family == f], labels[family == f]) for f in set(family.tolist())}

    def predict(self, text: str) -> tuple[str, float]:
        if self.families is None or not has_letter(text):
            return UNDETERMINED, 0.0
        row = frequencies(text)
        family, sure = self.families.predict(row)
        language, surer = self.languages[family].predict(row)
        return language, sure * surer


def held_out(doc_id: Column) -> Column:
    """The fifth of documents that no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def fit_language_model(docs: DataFrame, sample: int = SAMPLE, most_languages: int = MOST_LANGUAGES) -> LanguageModel:
    """Learn from about ``sample`` labelled documents, spread evenly over their languages.

    Every two languages of a family have a model of their own, so their number
    is bounded too: beyond ``most_languages``, the rarest aren't learned.
    Only frequencies reach the driver: ``2 * FEATURES`` bytes for each document.
    """
    ship_package(docs.sparkSession)
    labelled = (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"), F.col("lang").cast("string"))
                .where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL").where(~held_out(F.col("doc_id"))))
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_languages).collect()}
    each = sample // max(len(sizes), 1)
    # A hash of the id picks about ``each`` documents of every language.
    chance = F.coalesce(*[F.when(F.col("lang") == lang, F.lit(each / n)) for lang, n in sizes.items()], F.lit(0.0))
    picked = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) < chance * 1_000_003).select("doc_id", "text", "lang")

    def run(batches):
        for batch in batches:
            rows = [frequencies(t).astype(np.float16).tobytes() if has_letter(t) else None for t in text_strings(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("lang"), pa.array(rows, pa.binary())],
                                             ["doc_id", "lang", "row"])

    rows = (picked.mapInArrow(run, "doc_id bigint, lang string, row binary").where("row IS NOT NULL")
            .limit(2 * sample).collect())
    rows.sort(key=lambda r: (r["doc_id"], r["lang"], bytes(r["row"])))
    matrix = np.array([np.frombuffer(r["row"], np.float16) for r in rows], np.float32).reshape(-1, FEATURES)
    return LanguageModel(matrix, [r["lang"] for r in rows])


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) of each row's whole text.

    A null text and one without a letter are ``und`` with score 0. Null and
    repeated ids are kept, other columns dropped.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        for batch in batches:
            found = [model.predict(text) for text in text_strings(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                                              pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return identified_texts(docs).mapInArrow(run, "doc_id bigint, lang_pred string, score double")


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text has a letter; ``lang`` is filled in or corrected.

    A label gives way to another language that the model is sure of, unless it
    is one that the model never learned. A model that knows no language
    changes no label, and a missing one stays missing.
    """
    ship_package(docs.sparkSession)
    at = docs.columns.index("lang")

    def language(own: str | None, text: str) -> str | None:
        if not model.known or own and own not in model.known:
            return own
        found, score = model.predict(text)
        return found if not own or score >= SURE else own

    def run(batches):
        for batch in bounded_slices(batches):
            kept = batch.filter(pa.array([has_letter(text) for text in text_strings(batch)], pa.bool_()))
            columns = list(kept.columns)
            columns[at] = pa.array(map(language, columns[at].to_pylist(), text_strings(kept)), columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(run, docs.schema)
