"""Language identification with bit-sliced Bloom filters of letter trigrams.

One table of 64-bit masks serves all languages: bit ``l`` of a slot is set
when some trigram of language ``l`` hashes there, so one look-up tells every
language that contains a trigram. A text's trigrams are counted per language,
the counts are corrected for the share of slots that would answer by chance,
and the language that contains most of the text wins.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bazaarspark.llm.common import bound_batches, map_batches
from bazaarspark.session import checkpointed

UNDETERMINED = "und"
SLOT_BITS = 20
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
PIECE = 1 << 18


@dataclass(frozen=True)
class LanguageFilter:
    """Masks per slot, the language of each bit and its rate of chance answers."""

    languages: tuple[str, ...]
    masks: np.ndarray
    chance: np.ndarray


@functools.cache
def _letters() -> np.ndarray:
    """The lower-case letter of every code point, 0 for all that are no letters."""
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _runs(texts: list[str | None]):
    """Yield (numbers of texts, their pieces) of about PIECE characters; pieces of one text overlap by two."""
    numbers, pieces, size = [], [], 0
    for number, text in enumerate(texts):
        for at in range(0, len(text or ""), PIECE):
            numbers.append(number)
            pieces.append(text[max(0, at - 2):at + PIECE])
            size += len(pieces[-1])
            if size >= PIECE:
                yield numbers, pieces
                numbers, pieces, size = [], [], 0
    if pieces:
        yield numbers, pieces


def _trigrams(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The trigrams of all pieces, and the bounds of each piece's share of them.

    Whatever stands between two words counts as one separator; a trigram
    may begin or end with it, but doesn't reach across.
    """
    joined = "\n".join(["", *pieces, ""])
    letters = _letters()[np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)]
    kept = np.flatnonzero((letters > 0) | (np.concatenate(([1], letters[:-1])) > 0))
    codes = letters[kept].astype(np.uint64)
    if len(codes) < 3:
        return np.zeros(0, np.uint64), np.zeros(len(pieces) + 1, np.int64)
    grams = (codes[:-2] << np.uint64(42)) | (codes[1:-1] << np.uint64(21)) | codes[2:]
    inside = codes[1:-1] > 0
    starts = np.cumsum([1, *(len(piece) + 1 for piece in pieces)])
    return grams[inside], np.searchsorted(kept[1:-1][inside], starts)


def _slots(grams: np.ndarray) -> list[np.ndarray]:
    return [(grams * np.uint64(odd)) >> np.uint64(64 - SLOT_BITS) for odd in HASHES]


def _count_trigrams(batches):
    """Trigram counts per language, summed within the task."""
    counts: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def out():
        for language, (grams, n) in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)],
                ["language", "gram", "n"])
        counts.clear()

    for batch in batches:
        by_language: dict[str, list[str]] = {}
        for text, language in zip(batch["text"].to_pylist(), batch["language"].to_pylist()):
            by_language.setdefault(language, []).append(text)
        for language, texts in by_language.items():
            for _, pieces in _runs(texts):
                grams, n = np.unique(_trigrams(pieces)[0], return_counts=True)
                if language in counts:
                    old, old_n = counts[language]
                    both, where = np.unique(np.concatenate([old, grams]), return_inverse=True)
                    grams, n = both, np.bincount(where, np.concatenate([old_n, n])).astype(np.int64)
                counts[language] = grams, n.astype(np.int64)
        if sum(len(grams) for grams, _ in counts.values()) > 1_000_000:
            yield from out()
    yield from out()


def fit_languages(labelled: DataFrame, text: str = "text", language: str = "lang",
                  least_share: float = 2e-6, relative: float = 0.05) -> LanguageFilter:
    """Learn the filter from every labelled text.

    A trigram belongs to a language if it makes up at least ``least_share``
    of that language's trigrams and ``relative`` of the share that it has in
    the language where it is most common; quotations and names from other
    languages stay out that way. Rows without text or label are left out. Up
    to 64 languages fit in a mask; more raise a ValueError.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna()
    counts = checkpointed(map_batches(rows, _count_trigrams, "language string, gram long, n long")
                          .groupBy("language", "gram").agg(F.sum("n").alias("n")))
    totals = {r.language: r.n for r in counts.groupBy("language").agg(F.sum("n").alias("n"))
                                             .orderBy("language").limit(65).collect()}
    if len(totals) > 64:
        raise ValueError("more than 64 languages")
    languages = tuple(totals)
    masks, chance = np.zeros(1 << SLOT_BITS, np.uint64), np.zeros(len(languages))
    if languages:
        of_language = F.create_map(*[F.lit(x) for i, (k, n) in enumerate(totals.items())
                                     for x in (k, f"{i},{n}")])[F.col("language")]
        shares = counts.select(
            "gram", F.split(of_language, ",")[0].cast("int").alias("bit"),
            (F.col("n") / F.split(of_language, ",")[1].cast("double")).alias("share"))
        listed = (shares.groupBy("gram").agg(F.max("share").alias("most"), F.collect_list(F.struct("bit", "share")).alias("of"))
                        .select("gram", F.expr(
                            f"aggregate(filter(of, x -> x.share >= {least_share} and x.share >= {relative} * most),"
                            " 0L, (m, x) -> m | shiftleft(1L, x.bit))").alias("mask"))
                        .where("mask != 0"))

        def to_slots(batches):
            for batch in batches:
                slots = _slots(batch["gram"].to_numpy().astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(slots).astype(np.int64)), pa.concat_arrays([batch["mask"]] * len(slots))],
                    ["slot", "mask"])

        # At most one row per slot reaches the driver, however many trigrams there are.
        filled = (map_batches(listed, to_slots, "slot long, mask long")
                  .groupBy("slot").agg(F.bit_or("mask").alias("mask")).toPandas())
        masks[filled["slot"].to_numpy()] = filled["mask"].to_numpy().astype(np.int64).view(np.uint64)
        for i in range(len(languages)):
            chance[i] = (masks >> np.uint64(i) & np.uint64(1)).mean() ** len(HASHES)
    return LanguageFilter(languages, masks, chance)


def language_of(text: Column, model: LanguageFilter) -> Column:
    """struct<language string, score double> of each text.

    The score is the share of the text's trigrams that the language
    contains, corrected for chance. A text that is missing or has no
    letters, or any text when no language was learnt, is 'und' with score 0.
    Ties go to the language that comes first by name.
    """

    @F.arrow_udf("struct<language:string,score:double>")
    def identify(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        hits, totals = np.zeros((len(texts), len(model.languages))), np.zeros(len(texts))
        for numbers, pieces in _runs(texts):
            grams, bounds = _trigrams(pieces)
            masks = functools.reduce(np.bitwise_and, [model.masks[slots] for slots in _slots(grams)])
            np.add.at(totals, numbers, np.diff(bounds))
            for i in range(len(model.languages)):
                sums = np.concatenate([[0], np.cumsum((masks >> np.uint64(i)) & np.uint64(1), dtype=np.int64)])
                np.add.at(hits[:, i], numbers, np.diff(sums[bounds]))
        if not model.languages:
            hits, totals = np.zeros((len(texts), 1)), totals * 0
        chance = model.chance if model.languages else np.zeros(1)
        shares = np.clip((hits / np.maximum(totals, 1)[:, None] - chance) / np.maximum(1 - chance, 1e-9), 0, 1)
        best = shares.argmax(axis=1)
        names = [model.languages[b] if n else UNDETERMINED for b, n in zip(best, totals)]
        scores = np.where(totals > 0, shares[np.arange(len(texts)), best], 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores)], ["language", "score"])

    return identify(text)


def identify_languages(docs: DataFrame, model: LanguageFilter, text: str = "text") -> DataFrame:
    """``docs`` with the columns ``lang_pred`` and ``score`` (replacing any of these names)."""
    bound_batches(docs.sparkSession)
    return (docs.withColumn("lang_pred", language_of(F.col(text), model))
                .withColumn("score", F.col("lang_pred.score"))
                .withColumn("lang_pred", F.col("lang_pred.language")))
