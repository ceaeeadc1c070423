"""Language identification by word frequencies, with shorter and shorter letter runs for unseen words.

Each language has log frequencies of the words that its training texts use
repeatedly.  A word that no language knows is scored by its runs of four
letters, or of three, two or one when none of the longer ones is known.  A
text's language is the one with the largest sum over all its words.

That sum always favours some learned language, so a filter also looks at the share of
words that the model knows: texts in other languages have far fewer than its
training texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callgrid.llm.common import checkpointed, in_fold, read_table

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 2_000
LEAST_COUNT = 2
GRAM_LETTERS = 4
KEPT_WORDS = 300_000

_LETTERS = re.compile(r"[^\W\d_]+")


def split_letters(text: str | None) -> list[str]:
    """The lower-case words of a text.  Runs of number signs such as ``½`` are none."""
    return [w for w in _LETTERS.findall((text or "").lower()) if w.isalpha() or any(map(str.isalpha, w))]


def letter_runs(word: str, size: int) -> list[str]:
    """Runs of ``size`` letters; the word's ends count as letters in runs of two and more."""
    marked = word if size == 1 else f" {word} "
    return [marked[i:i + size] for i in range(len(marked) - size + 1)]


@dataclass
class LanguageModel:
    """``words`` and ``grams`` map to log frequencies, one for each of ``languages``."""
    languages: list[str]
    words: dict[str, np.ndarray]
    grams: dict[str, np.ndarray]
    least_known: float = 0.0  # below this share of known words, a text is in none of the languages
    places: dict[str, int] = field(default_factory=dict)
    table: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"places": {}, "table": None}

    def _rows(self, words: list[str]) -> np.ndarray:
        """The words' rows in ``table``; those of known words come first.  Rows of unseen words are kept for later texts until ``KEPT_WORDS`` are held."""
        new = {w for w in words if w not in self.places}
        if self.table is None or len(self.places) + len(new) > len(self.table):
            self.places, new = {w: i for i, w in enumerate(self.words)}, set(words) - self.words.keys()
            self.table = np.zeros((len(self.words) + max(KEPT_WORDS, len(new)), len(self.languages)), np.float32)
            self.table[:len(self.words)] = np.reshape(list(self.words.values()), (-1, len(self.languages)))
        for word in new:
            self.table[len(self.places)] = self.back_off(word)
            self.places[word] = len(self.places)
        return np.fromiter(map(self.places.__getitem__, words), np.int64, len(words))

    def back_off(self, word: str) -> np.ndarray:
        for size in range(GRAM_LETTERS, 0, -1):
            known = [self.grams[g] for g in letter_runs(word, size) if g in self.grams]
            if known:
                return sum(known) / len(known)
        return np.zeros(len(self.languages), np.float32)

    def predict(self, text: str | None) -> tuple[str, float, float]:
        """The likeliest language, its probability and the share of known words; ``und``, 0 and 0 without letters."""
        words = split_letters(text)
        if not words or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        rows = self._rows(words)
        total = self.table[rows].sum(axis=0, dtype=np.float64)
        odds = np.exp(total - total.max())
        return self.languages[int(odds.argmax())], float(odds.max() / odds.sum()), float((rows < len(self.words)).mean())


def _log_frequencies(counts: pd.DataFrame, key: str, languages: list[str]) -> dict[str, np.ndarray]:
    """For each key the log of its smoothed frequency per language, less their mean."""
    if counts.empty:
        return {}
    codes, keys = pd.factorize(counts[key])
    table = np.full((len(keys), len(languages)), 0.5)
    np.add.at(table, (codes, counts["lang"].map(languages.index).to_numpy(int)), counts["n"].to_numpy(float))
    table = np.log(table / table.sum(axis=0))
    return dict(zip(keys, (table - table.mean(axis=1, keepdims=True)).astype(np.float32)))


def train_languages(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE,
                    least_count: int = LEAST_COUNT) -> LanguageModel:
    """Learn from a random sample of about ``docs_per_language`` texts of each language in ``lang``."""
    docs = docs.where("lang is not null").select("lang", "text")
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    shares = {lang: min(1.0, docs_per_language / n) for lang, n in sizes.items()}
    split = F.pandas_udf(lambda texts: pd.Series(map(split_letters, texts)), "array<string>")
    sample = docs.sampleBy("lang", shares, seed=1) if shares else docs
    counts = checkpointed(sample.select("lang", F.explode(split("text")).alias("word"))
                          .groupBy("lang", "word").agg(F.count("*").alias("n")))

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["gram"] = [[g for size in range(1, GRAM_LETTERS + 1) for g in letter_runs(w, size)]
                             for w in batch["word"]]
            yield batch[["lang", "gram", "n"]].explode("gram")

    grams = (counts.mapInPandas(runs, "lang string, gram string, n long")
             .groupBy("lang", "gram").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count))
    languages = sorted(sizes)
    model = LanguageModel(languages, _log_frequencies(counts.where(F.col("n") >= least_count).toPandas(), "word", languages),
                          _log_frequencies(grams.toPandas(), "gram", languages))
    # The filter is on the text: one on the prediction would run the model a second time, in further Python workers.
    known = sample.where(F.col("text").rlike(r"\p{L}")).select(identify(sample, model).alias("found"))
    # Half of what all but one in a hundred training texts reach: new texts in these languages have more unseen words.
    model.least_known = (known.agg(F.percentile_approx("found.known", 0.01)).first()[0] or 0.0) / 2
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text"):
    """A column of structs (lang_pred, score, known), one for each text."""
    held = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, known double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([held.value.predict(t) for t in texts], columns=["lang_pred", "score", "known"])

    return predict(text_col)


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages that its ``lang`` column names.

    Null texts and texts without letters are in none.  Repeated rows are kept or dropped alike.
    """
    model = train_languages(docs)
    found = docs.select(F.struct("*").alias("doc"), identify(docs, model).alias("found"))
    return found.where((F.col("found.lang_pred") != UNDETERMINED) & (F.col("found.score") >= least_score)
                       & (F.col("found.known") >= model.least_known)).select("doc.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language; a quarter of the ids is held out of training to measure the model."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    model = train_languages(docs.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), identify(docs, model).alias("found"))
            .select("doc_id", "held_out", "found.*"))
