"""Language identification by compression.

Every language has a raw-content zstandard dictionary, made of text in that language. A text
is compressed against each of them, and the language whose dictionary saves most wins. Long
texts are compressed block by block, because within one long frame a text soon becomes its
own dictionary and the languages no longer differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripmart.llm.tables import add_columns, table, text_slices

UNKNOWN = "und"
#: Bound of the sample that a language's dictionary is made of.
SAMPLE_DOCUMENTS = 150
SAMPLE_CHARS = 600
BLOCK_CHARS = 4000
#: Short matches count: related words of a language share syllables rather than whole words.
SEARCH = {
    "strategy": zstandard.STRATEGY_GREEDY, "window_log": 17, "hash_log": 15, "chain_log": 15, "search_log": 3, "min_match": 4
}
#: A text is rejected if the best language saves less than this share over the next one.
MARGIN = 0.004

_NO_LETTERS = regex.compile(r"\P{L}+")


def letters(text: str) -> str:
    """The words of a text in lower case, without numbers and signs."""
    return _NO_LETTERS.sub(" ", text.lower())


def fit_dictionaries(
    labelled: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, sample_chars: int = SAMPLE_CHARS
) -> dict[str, bytes]:
    """Dictionary per language from ``labelled(doc_id, text, lang)``.

    Takes a passage of ``sample_chars`` from ``sample_documents`` texts a language. A hash of the
    id chooses the texts and where in the whole text the passage lies, so what reaches the driver is
    bounded. Rows with a null or empty text or a null language teach nothing; repeated rows count
    as often as they occur. An empty table gives no dictionary.
    """
    later = F.greatest(F.length("text") - sample_chars, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64("doc_id", F.lit("start")), later) + 1).cast("int")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (
        labelled.where("lang is not null and length(text) > 0")
        .select("lang", "doc_id", F.substring("text", start, sample_chars).alias("text"))
        .withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= sample_documents)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list("text")).alias("texts"))
    )
    return {row.lang: " ".join(map(letters, row.texts)).encode() for row in sample.collect()}


def _predict(dictionaries: dict[str, bytes], margin: float):
    names = sorted(dictionaries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders, search = [], zstandard.ZstdCompressionParameters(write_content_size=0, write_dict_id=0, **SEARCH)
        for name in names:
            words = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            words.precompute_compress(compression_params=search)
            coders.append(zstandard.ZstdCompressor(dict_data=words, compression_params=search))
        for batch in text_slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                text = letters(text or "")
                if not names or not text.strip():
                    found.append((UNKNOWN, 0.0, True))
                    continue
                blocks = [text[i : i + BLOCK_CHARS].encode() for i in range(0, len(text), BLOCK_CHARS)]
                sizes = [sum(len(c.compress(b)) for b in blocks) for c in coders]
                best = int(np.argmin(sizes))
                second = min((s for i, s in enumerate(sizes) if i != best), default=2 * sizes[best])
                score = (second - sizes[best]) / second
                found.append((names[best], score, score < margin))
            languages, scores, rejected = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(languages, pa.string()), pa.array(scores), pa.array(rejected)],
                [*batch.schema.names, "lang_pred", "score", "rejected"],
            )

    return run


def identify_languages(documents: DataFrame, dictionaries: dict[str, bytes], margin: float = MARGIN) -> DataFrame:
    """Predict the language of every ``documents(text)``: the same rows with three more columns.

    ``lang_pred`` is the language whose dictionary compresses the text best (the first by
    name among equals), ``score`` the share it saves over the next best, and ``rejected``
    says that this share is under ``margin``. Texts that are null or have no letter, and all
    texts if there is no dictionary, get ``und``, 0 and true. No other column is looked at, and
    an empty table gives no rows.
    """
    return add_columns(
        documents, _predict(dictionaries, margin), "lang_pred string, score double, rejected boolean"
    )


def held_out() -> Column:
    """A quarter of the documents, by id, that no language model is fitted on."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; the dictionaries come from documents not held out."""
    documents = table(spark, data_dir, "documents")
    dictionaries = fit_dictionaries(documents.where(~held_out()))
    return identify_languages(documents.select("doc_id", "text"), dictionaries).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected"
    )
