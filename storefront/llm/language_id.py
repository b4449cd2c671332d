"""Language identification by unigram pieces, summed over all segmentations.

A fixed public vocabulary gives the pieces; each language has its own piece probabilities.
The probability of a word in a language is the sum over every way to cut it into pieces,
found by a forward pass, and a text is as likely as its words together.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefront.llm.fragments import slices, tokenizer_file
from storefront.llm.token_counts import SPACE

UNKNOWN = "und"
SAMPLE_ROWS, LANGUAGE_ROWS = 20_000, 200
_LETTER = re.compile(r"[^\W\d_]")


@dataclass(eq=False)
class LanguageModel:
    """Piece probabilities by language; row 0 is the probability of any single other character.

    `usual` is the log probability per character of a typical text in each language.
    """

    languages: list[str]
    priors: np.ndarray
    pieces: dict[str, int]
    probabilities: np.ndarray
    usual: np.ndarray
    longest: int
    index: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    held: int = 0
    limit: int = 2_000_000

    def forget(self) -> None:
        """Drops the word scores."""
        self.index, self.scores, self.held = {}, np.zeros((0, len(self.languages))), 0

    def forward(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, summed over every way to cut it into pieces."""
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        own = [words[i] for i in order]
        lengths = np.array([len(word) for word in own])
        logs = np.zeros((len(own), len(self.languages)))
        # Probabilities of the word's starts up to each of the last places, in turn; the logs hold what was divided out.
        room = self.longest + 1
        sums = np.zeros((room, len(own), len(self.languages)))
        sums[0] = 1
        alive = len(own)
        for end in range(1, lengths[0] + 1):
            starts = range(max(0, end - self.longest), end)
            going, piece = own[:alive], self.pieces.get
            # The last row of the probabilities is zero: no such piece.
            found = np.array([piece(word[start:end], -1) for start in starts for word in going]).reshape(-1, alive)
            found[-1][found[-1] < 0] = 0
            total = self.probabilities[found[0]] * sums[starts[0] % room, :alive]
            for start, row in zip(starts[1:], found[1:]):
                total += self.probabilities[row] * sums[start % room, :alive]
            sums[end % room, :alive] = total
            still = int(np.searchsorted(-lengths, -end, "left"))
            logs[still:alive] += np.log(total[still:])
            if end % self.longest == 0:
                logs[:still] += np.log(total[:still])
                sums[:, :still] /= total[:still]
            alive = still
        result = np.empty_like(logs)
        result[order] = logs
        return result

    def learn_words(self, words: set[str]) -> None:
        """Scores words that aren't held yet; starts again when those held have over `limit` characters."""
        new = [w for w in words if w not in self.index]
        if not self.index or self.held + sum(map(len, new)) > self.limit:
            self.forget()
            new = [*words]
        new.sort(key=len)
        parts = [self.forward([SPACE + word for word in new[i : i + 5000]]) for i in range(0, len(new), 5000)]
        self.index.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
        self.scores = np.concatenate([self.scores, *parts])
        self.held += sum(map(len, new))

    def log_probabilities(self, texts: list[str]) -> Iterator[tuple[np.ndarray, int]]:
        """For each text: its log probability in every language, and the characters that it covers."""
        words = [text.lower().split() for text in texts]
        self.learn_words(set().union(*words))
        for own in words:
            yield self.scores[[*map(self.index.__getitem__, own)]].sum(axis=0), len(own) + sum(map(len, own))

    def predict(self, texts: list[str | None]) -> list[tuple[str, float, float]]:
        """For each text: the most likely language, its posterior probability, and the text's cost.

        The cost is the negative log probability per character in that language, over what is usual for it.
        """
        if not self.languages:
            return [(UNKNOWN, 0.0, 0.0)] * len(texts)
        result = []
        for text, (logs, length) in zip(texts, self.log_probabilities([text or "" for text in texts])):
            total = self.priors + logs
            best = int(total.argmax())
            if text and _LETTER.search(text):
                score = float(1 / np.exp(total - total[best]).sum())
                result.append((self.languages[best], score, float(logs[best] / length / self.usual[best])))
            else:
                result.append((UNKNOWN, 0.0, 0.0))
        return result


def fit(
    labelled: DataFrame,
    model_path: str,
    sample_rows: int = SAMPLE_ROWS,
    text_col: str = "text",
    lang_col: str = "lang",
    smoothing: float = 0.1,
) -> LanguageModel:
    """Learns piece probabilities from rows with a text and a language.

    About `sample_rows` rows are read, chosen by a hash of the text, but at least about LANGUAGE_ROWS of
    each language, or all it has; they only fit the classifier. Counts come back as one row per language and piece.
    The typical log probability per character is the median over about LANGUAGE_ROWS of each language.
    """
    content = tokenizer_file(model_path)
    usable = labelled.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).dropna()
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    share = sample_rows / max(1, sizes.agg(F.sum("rows")).first()[0] or 0)
    part = F.pmod(F.xxhash64("text"), F.lit(10**12)) / 10**12
    sampled = usable.join(F.broadcast(sizes), "lang").where(part < F.greatest(F.lit(share), LANGUAGE_ROWS / F.col("rows")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        counts: dict[str, np.ndarray] = {}
        for part in slices(batches):
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                ids = processor.encode(" ".join(text.lower().split()))
                own = counts.setdefault(lang, np.zeros(processor.get_piece_size(), np.int64))
                own += np.bincount(np.array(ids, np.int64), minlength=len(own))
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            columns = [pa.array([lang] * len(used)), pa.array(used), pa.array(own[used])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "piece", "n"])

    found = (
        sampled.select("lang", "text").mapInArrow(count, "lang string, piece long, n long").groupBy("lang", "piece").agg(F.sum("n").alias("n"))
    ).toPandas()
    model = language_model(found, sentencepiece.SentencePieceProcessor(model_proto=content), smoothing)
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in slices(batches):
            found = zip(part.column(0).to_pylist(), model.log_probabilities(part.column(1).to_pylist()))
            rows = [(lang, logs[model.languages.index(lang)] / length) for lang, (logs, length) in found if length]
            yield pa.RecordBatch.from_pylist([{"lang": lang, "level": level} for lang, level in rows], level)
        model.forget()

    level = pa.schema([("lang", pa.string()), ("level", pa.float64())])
    few = usable.join(F.broadcast(sizes), "lang").where(part < LANGUAGE_ROWS / F.col("rows")).select("lang", "text")
    levels = few.mapInArrow(measure, "lang string, level double").groupBy("lang").agg(F.median("level")).collect()
    usual = dict(map(tuple, levels))
    return replace(model, usual=np.array([usual.get(lang, -1.0) for lang in model.languages]))


def language_model(counts, processor: sentencepiece.SentencePieceProcessor, smoothing: float) -> LanguageModel:
    """The model of counts by lang and piece; every piece of the vocabulary keeps some probability."""
    languages = sorted(counts["lang"].unique())
    table = np.zeros((processor.get_piece_size(), len(languages)))
    table[counts["piece"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    normal = [
        i for i in range(len(table)) if not (processor.is_byte(i) or processor.is_control(i) or processor.is_unknown(i))
    ]
    total = table.sum(axis=0) + smoothing * (len(normal) + 1)
    probabilities = np.zeros((len(normal) + 2, len(languages)))
    probabilities[1:-1] = (table[normal] + smoothing) / total
    probabilities[0] = smoothing / total.max() if languages else 0
    pieces = {processor.id_to_piece(i): n for n, i in enumerate(normal, 1)}
    return LanguageModel(languages, np.log(total / total.sum()), pieces, probabilities, -np.ones(len(languages)), max(map(len, pieces)))


def identify_languages(
    texts: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Language of every text: id, lang_pred, score (posterior probability, 0 to 1) and cost.

    The cost compares the text's probability per character with what is usual for the language: about 1, and
    about 2 for a text in a language that wasn't taught.

    One row per input row. A text that is null or has no letter is `und` with score 0, as is
    every text when no language was learnt. Other columns take no part.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for part in slices(batches):
                languages, scores, costs = zip(*shared.value.predict(part.column(1).to_pylist()))
                columns = [part.column(0), pa.array(languages), pa.array(scores), pa.array(costs)]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "lang_pred", "score", "cost"])
        finally:
            # Workers go on to other stages.
            shared.value.forget()

    rows = texts.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = rows.mapInArrow(predict, "id long, lang_pred string, score double, cost double")
    return found.withColumnRenamed("id", id_col)


def with_known_language(
    texts: DataFrame, model: LanguageModel, min_score: float = 0.5, max_cost: float = 1.5, text_col: str = "text"
) -> DataFrame:
    """The rows, with all their columns, whose language the model tells with at least `min_score`.

    A text that costs over `max_cost` times as much as usual is in a language that wasn't taught, or in none,
    and goes. So do null and empty texts and those without a letter. Repeated rows are judged alike.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for part in slices(batches):
                found = shared.value.predict(part.column(part.schema.get_field_index(text_col)).to_pylist())
                known = [lang != UNKNOWN and score >= min_score and cost <= max_cost for lang, score, cost in found]
                yield part.filter(pa.array(known))
        finally:
            shared.value.forget()

    return texts.mapInArrow(keep, texts.schema)
