"""Language identification with interpolated Kneser-Ney character models.

One model per language predicts each character of a word from up to four
before it. All models share sorted arrays of n-gram hashes, one per order,
with a column of log-probabilities per language. A text goes to the language
with the lowest cross-entropy per character. It is rejected when even that lies closer
to a blind guess than to the worst labelled texts of the language.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.shared import slices, table

ORDER = 5
SAMPLE_ROWS = 1500
CALIBRATION_ROWS = 1500
WORST_SHARE = 0.001
SPREAD_BITS = 3.0
SCORE_CHARACTERS = 20
MEMO_WORDS = 150_000
LETTERS = regex.compile(r"\p{L}+")
BASE = 0x9E3779B97F4A7C15


def hashed(codes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the ``size`` characters that end at each place."""
    total = np.zeros(len(codes), np.uint64)
    for back in range(size):
        factor = np.uint64(pow(BASE, back + 1, 1 << 64))
        total[back:] += (codes[: len(codes) - back] + np.uint64(1)) * factor
    return total


def hashed_grams(grams: list[str], size: int) -> np.ndarray:
    codes = np.frombuffer("".join(grams).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return hashed(codes, size)[size - 1 :: size] if size else np.zeros(len(grams), np.uint64)


@dataclass
class Model:
    """Sorted n-gram and context hashes by order, with log2 values per language."""

    languages: list[str]
    unseen: float
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Per word: minus log2 of its probability in each language, then its characters."""
        text = " " + " ".join(words) + " "
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        ends = np.cumsum(lengths)
        starts = ends - lengths
        inside = np.arange(1, len(codes)) - np.repeat(starts, lengths)
        score = np.full((len(codes) - 1, len(self.languages)), self.unseen, np.float32)
        before = None
        for size, ((keys, values), (known, weights)) in enumerate(zip(self.grams, self.contexts, strict=True), 1):
            here = hashed(codes, size)
            fits = np.flatnonzero(inside >= size - 1)
            own = here[fits + 1]
            at = np.minimum(np.searchsorted(keys, own), len(keys) - 1)
            found = keys[at] == own
            score[fits[found]] = values[at[found]]
            if before is not None:  # back off with the weight of the context, if that was ever seen
                rest = fits[~found]
                context = before[rest]
                at = np.minimum(np.searchsorted(known, context), len(known) - 1)
                seen = known[at] == context
                score[rest[seen]] += weights[at[seen]]
            before = here
        return np.column_stack([-np.add.reduceat(score, starts), lengths])


def build_model(counts: dict[str, Counter]) -> Model:
    """Interpolated Kneser-Ney models from counts of each character with its longest context.

    A shorter n-gram counts in how many contexts it occurs, or how often if
    it begins a word.
    """
    languages = sorted(counts)
    levels: list[dict[str, Counter]] = [{} for _ in range(ORDER + 1)]
    for language in languages:
        for gram, n in counts[language].items():
            levels[len(gram)].setdefault(language, Counter())[gram] = n
        for size in range(ORDER, 1, -1):
            shorter = levels[size - 1].setdefault(language, Counter())
            shorter.update(g[1:] for g in levels[size].setdefault(language, Counter()))
    alphabet = {g for level in levels[1].values() for g in level}
    unseen = -float(np.log2(len(alphabet) + 1))
    lower: dict[str, np.ndarray] = {}
    grams, contexts = [], []
    for size in range(1, ORDER + 1):
        union = sorted({g for level in levels[size].values() for g in level})
        places = sorted({g[:-1] for g in union})
        place_of = {c: k for k, c in enumerate(places)}
        place = np.fromiter((place_of[g[:-1]] for g in union), np.int64, len(union))
        below = np.array([lower[g[1:]] for g in union]) if size > 1 else np.full((len(union), len(languages)), 2**unseen)
        value = np.empty((len(union), len(languages)))
        weight = np.ones((len(places), len(languages)))
        for k, language in enumerate(languages):
            level = levels[size][language]
            count = np.fromiter((level[g] for g in union), np.float64, len(union))
            once, twice = (count == 1).sum(), (count == 2).sum()
            discount = once / (once + 2 * twice) if once and twice else 0.5
            total = np.bincount(place, count, len(places))
            kinds = np.bincount(place, count > 0, len(places))
            np.divide(discount * kinds, total, out=weight[:, k], where=total > 0)
            own = np.maximum(count - discount, 0) / np.maximum(total, 1)[place]
            value[:, k] = own + weight[place, k] * below[:, k]
        lower = dict(zip(union, value, strict=True))
        for names, numbers, length, out in ((union, value, size, grams), (places, weight, size - 1, contexts)):
            keys = hashed_grams(names, length)
            order = np.argsort(keys)
            out.append((keys[order], np.log2(numbers[order]).astype(np.float32)))
    return Model(languages, unseen, grams, contexts)


class Scorer:
    """Scores texts; keeps the scores of words it has met."""

    def __init__(self, model: Model):
        self.model = model
        self.row: dict[str, int] = {}
        self.rows = np.zeros((0, len(model.languages) + 1))

    def _rows(self, chunks: list[str]) -> np.ndarray:
        new = [c for c in chunks if c not in self.row]
        if len(self.row) + len(new) > MEMO_WORDS:
            self.row, self.rows, new = {}, self.rows[:0], chunks
        if new:
            words = [[c] if c.isalpha() else LETTERS.findall(c) for c in new]
            scores = np.zeros((len(new), self.rows.shape[1]))
            flat = [w for each in words for w in each]
            if flat:
                owner = np.repeat(np.arange(len(new)), [len(each) for each in words])
                np.add.at(scores, owner, self.model.word_scores(flat))
            self.row.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.rows = np.concatenate([self.rows, scores])
        return self.rows[[self.row[c] for c in chunks]]

    def totals(self, texts: pa.Array) -> np.ndarray:
        """Per text the sums of its words' scores and characters."""
        lists = pc.split_pattern(pc.utf8_lower(pc.fill_null(texts, "")), " ")
        sizes = pc.list_value_length(lists).to_numpy()
        coded = lists.flatten().dictionary_encode()
        rows = self._rows(coded.dictionary.to_pylist())
        return np.add.reduceat(rows[coded.indices.to_numpy()], np.cumsum(sizes) - sizes)


def score_texts(docs: DataFrame, model: Model, with_text: bool = False) -> DataFrame:
    """Adds the best language, its cross-entropy in bits per character, a score and the characters scored; drops the text unless asked."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    carried = [f for f in docs.schema.fields if with_text or f.name != "text"]
    names = [f.name for f in carried]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(shared.value)
        for batch in slices(batches):
            totals = scorer.totals(batch.column("text"))
            length = totals[:, -1]
            bits = totals[:, :-1] / np.maximum(length, 1)[:, None]
            best = bits.argmin(axis=1)
            least = bits.min(axis=1)
            share = 1 / np.exp2((least[:, None] - bits) * np.minimum(length, SCORE_CHARACTERS)[:, None]).sum(axis=1)
            some = length > 0
            language = pa.array([scorer.model.languages[k] if s else "und" for k, s in zip(best, some, strict=True)], pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), language, pa.array(np.where(some, share, 0.0)), pa.array(least), pa.array(length.astype(np.int64))],
                names=[*names, "lang_pred", "score", "bits", "letters"],
            )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried)
    return docs.mapInArrow(work, f"{kept}, lang_pred string, score double, bits double, letters long")


def excess_bits() -> F.Column:
    """Cross-entropy less what chance adds in a short text."""
    return F.col("bits") - F.lit(SPREAD_BITS) / F.sqrt(F.greatest("letters", F.lit(1)))


def train(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, calibration_rows: int = CALIBRATION_ROWS) -> tuple[Model | None, dict[str, float]]:
    """The models, and per language the cross-entropy above which a text is rejected.

    Learns from about ``sample_rows`` texts of each language and calibrates on
    about ``calibration_rows`` others, chosen by a hash of ``doc_id``.
    """
    usable = labelled.where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}  # a row per language
    if not sizes:
        return None, {}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 53)) / F.lit(1 << 53)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, 1.0 / n)])[F.col("lang")]
    picked = usable.withColumn("place", place).withColumn("share", share)
    sample = picked.where((F.col("place") < F.col("share") * sample_rows) | (F.col("share") * sample_rows > 0.5))
    word = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0)))
    words = sample.select("lang", word.alias("word")).groupBy("lang", "word").count()
    padded = F.concat(F.lit(" "), F.col("word"), F.lit(" "))
    # Each character after the first blank, with as much of the word before it as the order allows.
    gram = F.explode(
        F.transform(
            F.sequence(F.lit(2), F.length("word") + 2),
            lambda end: F.substring(F.col("padded"), F.greatest(end - (ORDER - 1), F.lit(1)), F.least(end, F.lit(ORDER))),
        )
    )
    grams = words.withColumn("padded", padded).select("lang", "count", gram.alias("gram")).groupBy("lang", "gram").agg(F.sum("count").alias("n"))
    counts: dict[str, Counter] = {}
    for row in grams.toLocalIterator():  # bounded by the sample
        counts.setdefault(row.lang, Counter())[row.gram] = row.n
    if not counts:
        return None, {}
    model = build_model(counts)
    far = (F.col("place") >= F.col("share") * sample_rows) | (F.col("share") * sample_rows > 0.5)
    rest = picked.where(far & (F.col("place") < F.col("share") * (sample_rows + calibration_rows)))
    scored = score_texts(rest.select("lang", "text"), model).where("letters > 0 and lang = lang_pred")
    limits = scored.groupBy("lang").agg(F.percentile(excess_bits(), F.lit(1 - WORST_SHARE)).alias("limit"))
    return model, {r.lang: (r.limit - model.unseen) / 2 for r in limits.collect()}


def in_held_out_part() -> F.Column:
    """A fixed quarter of the documents, never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def identify(docs: DataFrame, *carried: str, with_text: bool = False) -> DataFrame:
    """The language of every text: ``doc_id``, ``held_out``, ``lang_pred``, ``score``, ``rejected`` and more.

    Learns from the ``lang`` of three quarters of the rows and predicts from
    ``text`` alone. A null text, one without letters, and any text when no
    row has a label are ``und`` with score 0 and rejected. Equal texts get
    equal results; repeated rows are kept; an empty table gives no rows.
    Columns named in ``carried`` are passed on, and ``text`` if asked for.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", *carried)
    model, limits = train(docs.where(~F.coalesce(in_held_out_part(), F.lit(False))))
    rows = docs.select("doc_id", F.coalesce(in_held_out_part(), F.lit(False)).alias("held_out"), "text", *carried)
    carried = (*carried, "text") if with_text else carried
    if model is None:
        return rows.select("doc_id", "held_out", F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(True).alias("rejected"), *carried)
    limit = F.create_map(*[F.lit(x) for item in limits.items() for x in item])[F.col("lang_pred")] if limits else F.lit(None).cast("double")
    rejected = (F.col("letters") == 0) | F.coalesce(excess_bits() > limit, F.lit(False))
    return score_texts(rows, model, with_text).select("doc_id", "held_out", "lang_pred", "score", rejected.alias("rejected"), "bits", "letters", *carried)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is not rejected, with all columns as they are.

    Texts stay in the tasks that read them; nothing is joined.
    """
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("others")
    rows = docs.select("doc_id", "text", "lang", others)
    return identify(rows, "others", with_text=True).where("not rejected").select("text", "others.*").select(docs.columns)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of the corpus."""
    return identify(table(spark, folder, "documents"))
