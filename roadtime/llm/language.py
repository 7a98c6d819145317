"""Language identification for texts that may mix languages.

Every word gets a score per language from its letter trigrams. The script of
the word leaves only the languages written in it. Viterbi decoding with a
penalty for switching then labels whole stretches of text, so that single
ambiguous words follow their neighbours.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadtime.llm.chains import viterbi
from roadtime.llm.text import packed, packed_schema, text_blocks, unpacked
from roadtime.sources.tables import table_path

#: First code points of script ranges; each range ends where the next begins.
SCRIPTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B00: "Oriya", 0x0B80: "Tamil",
    0x0C00: "Telugu", 0x0C80: "Kannada", 0x0D00: "Malayalam", 0x0D80: "Sinhala", 0x0E00: "Thai", 0x0E80: "Lao",
    0x0F00: "Tibetan", 0x1000: "Myanmar", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic", 0x13A0: "other",
    0x1E00: "Latin", 0x1F00: "Greek", 0x2000: "other", 0x3040: "Kana", 0x3100: "other", 0x3400: "Han", 0xA000: "other",
    0xAC00: "Hangul", 0xD7B0: "other", 0xF900: "Han", 0xFB00: "other", 0x20000: "Han",
}
SCRIPT_NAMES = sorted(set(SCRIPTS.values()))
TRIGRAM_SLOTS = 1 << 16


@cache
def _characters() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: 1 + its script if it is a letter, else 0; its lower case."""
    letters = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
    ranges = np.array([SCRIPT_NAMES.index(name) + 1 for name in SCRIPTS.values()], np.uint8)
    lower = np.arange(0x110000, dtype=np.uint32)
    for c in np.flatnonzero(letters).tolist():
        if len(small := chr(c).lower()) == 1:
            lower[c] = ord(small)
    return np.where(letters, ranges[np.searchsorted(list(SCRIPTS), np.arange(0x110000), side="right") - 1], 0).astype(np.uint8), lower


def _words(ends: np.ndarray, block: np.ndarray):
    """(row ends in characters, start of each word, row ends in words,
    script of each character, trigram slot of each letter, first letter of each word)."""
    codes = np.frombuffer(block.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    ends = np.append(0, np.cumsum((block & 0xC0) != 0x80))[ends]
    scripts, lower = _characters()
    script = scripts[codes]
    inside = script > 0
    before = np.append(False, inside[:-1])
    before[ends[ends < len(codes)]] = False
    starts = np.flatnonzero(inside & ~before)
    around = np.zeros(len(codes) + 2, np.uint32)
    around[1:-1] = np.where(inside, lower[codes], 0)
    slots = around[:-2] * np.uint32(0x9E3779B1) + around[1:-1] * np.uint32(0x85EBCA6B) + around[2:] * np.uint32(0xC2B2AE35)
    slots = ((slots ^ (slots >> np.uint32(15))) * np.uint32(0x2C1B3C6D)) >> np.uint32(16)
    return ends, starts, np.searchsorted(starts, ends), script, slots[inside], np.append(0, np.cumsum(inside))[starts]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, slot, n): trigrams, then letters by script, of each language in a partition."""
    counts: dict[str, np.ndarray] = {}
    size = TRIGRAM_SLOTS + len(SCRIPT_NAMES)
    for batch in batches:
        langs = batch.column("lang").to_pylist()
        for first, ends, block in text_blocks(batch.column("text")):
            ends, _, _, script, slots, _ = _words(ends, block)
            letters = np.append(0, np.cumsum(script > 0))[ends]
            script = script[script > 0]
            for k, (a, b) in enumerate(zip([0, *letters[:-1]], letters)):
                own = counts.setdefault(langs[first + k], np.zeros(size, np.int64))
                np.add.at(own, slots[a:b], 1)
                own[TRIGRAM_SLOTS:] += np.bincount(script[a:b] - 1, minlength=len(SCRIPT_NAMES))
    for lang, own in counts.items():
        slot = np.flatnonzero(own)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot), pa.string()), pa.array(slot.astype(np.int32)), pa.array(own[slot])],
                                         ["lang", "slot", "n"])


@dataclass
class LanguageModel:
    languages: list[str]
    trigrams: np.ndarray  # log probability by slot and language
    scripts: np.ndarray  # 0 where a language uses a script, else a large negative score


def fit_languages(examples: DataFrame) -> LanguageModel:
    """Learn from all rows (text, lang); rows with a null lang are left out.

    Tasks send sums of a fixed size per language, whatever the number of rows.
    """
    examples = examples.toDF("text", "lang").where("lang is not null")
    counts = examples.mapInArrow(_count, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((TRIGRAM_SLOTS + len(SCRIPT_NAMES), len(languages)))
    table[counts["slot"], np.searchsorted(languages, counts["lang"]) if len(counts) else []] = counts["n"]
    trigrams, scripts = table[:TRIGRAM_SLOTS] + 0.1, table[TRIGRAM_SLOTS:]
    used = scripts >= 0.01 * scripts.sum(0)
    used |= ~used.any(1, keepdims=True)
    return LanguageModel(languages, np.log(trigrams / trigrams.sum(0)).astype(np.float32), np.where(used, 0, -1000).astype(np.float32))


def _label(model: LanguageModel, switch_penalty: float) -> Callable:
    names = np.array([*model.languages, "und"], object)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, row_ends, starts, stops, letters = [], [0], [], [], []
            for _, ends, block in text_blocks(batch.column("text"), 8_000_000 // (len(model.languages) + 1)):
                ends, start, word_ends, script, slots, first = _words(ends, block)
                if len(start) and model.languages:
                    scores.append(np.add.reduceat(model.trigrams[slots], first, axis=0) + model.scripts[script[start] - 1])
                size = np.diff(np.append(first, len(slots)))
                offset = np.repeat(np.append(0, ends[:-1]), np.diff(word_ends, prepend=0))
                starts.append(start - offset)
                stops.append(start + size - offset)
                letters.append(size)
                row_ends += (word_ends + row_ends[-1]).tolist()
            row_ends, starts, stops, letters = np.array(row_ends[1:], int), *(np.concatenate([np.zeros(0, int), *x]) for x in (starts, stops, letters))
            rows, kinds = len(row_ends), len(model.languages)
            row = np.repeat(np.arange(rows), np.diff(row_ends, prepend=0))
            lang = viterbi(np.concatenate(scores), row_ends, switch_penalty).astype(int) if scores else np.full(len(row), kinds)
            share = np.bincount(row * (kinds + 1) + lang, letters, minlength=rows * (kinds + 1)).reshape(rows, kinds + 1)
            total = share.sum(1)
            best = np.where(total > 0, share.argmax(1), kinds)
            new = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (lang[1:] != lang[:-1]))[:len(row)])
            last = np.append(new[1:], len(row))[:len(new)] - 1
            spans = pa.StructArray.from_arrays([pa.array(starts[new].astype(np.int32)), pa.array(stops[last].astype(np.int32)),
                                                pa.array(names[lang[new]], pa.string())], ["start", "stop", "lang"])
            spans = pa.ListArray.from_arrays(pa.array(np.append(0, np.searchsorted(new, row_ends)).astype(np.int32)), spans)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "text", "rest")), pa.array(names[best], pa.string()),
                 pa.array(np.where(best < kinds, share[np.arange(rows), best] / np.maximum(total, 1), 0.0)), spans],
                ["id", "text", "rest", "lang_pred", "score", "spans"])
    return label


def identify_languages(documents: DataFrame, model: LanguageModel, *, id_column: str = "doc_id", text_column: str = "text",
                       switch_penalty: float = 6.0) -> DataFrame:
    """Documents with lang_pred, score and spans (replacing columns of these names).

    ``spans`` lists stretches of one language as (start, stop, lang), counted
    in characters. ``lang_pred`` is the language of most letters and ``score``
    its share of them. Texts without a letter (null, empty, digits only) are
    ``und`` with score 0 and no spans, and so is all text if the model knows no
    language.
    """
    added = ("lang_pred", "score", "spans")
    docs = packed(documents, id_column, text_column, added)
    schema = packed_schema(docs, "lang_pred string, score double, spans array<struct<start:int,stop:int,lang:string>>")
    return unpacked(docs.mapInArrow(_label(model, switch_penalty), schema), documents, id_column, text_column, added)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, by a model of four fifths of the labelled ones."""
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = fit_languages(documents.where(~held_out).select("text", "lang"))
    return identify_languages(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
