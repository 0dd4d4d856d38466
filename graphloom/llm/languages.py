"""Language identification by compression.

Each language has a dictionary of sample texts. A text is in the language whose
dictionary lets zstandard pack it into the fewest bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.byte_columns import small_batches
from graphloom.session import ship_package

UNKNOWN = "und"
#: Sample texts for each language, and bytes that each of them and a dictionary may have.
SAMPLE_TEXTS, TEXT_BYTES, DICTIONARY_BYTES = 256, 2048, 128 << 10
LEVEL = 3


def sample_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """A dictionary of sample texts for each value of ``lang``, from rows of doc_id, text and lang.

    The sample is bounded: the SAMPLE_TEXTS rows a language that come first by a hash
    of their id, of which equal texts count once and long ones give their middle part.
    Rows without a language, an id or a text are passed over.
    """
    usable = labelled.filter("lang IS NOT NULL AND doc_id IS NOT NULL AND text <> ''")
    first = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = usable.select("doc_id", "lang").withColumn("place", F.row_number().over(first))
    ids = [row.doc_id for row in chosen.filter(F.col("place") <= SAMPLE_TEXTS).select("doc_id").distinct().collect()]
    middle = F.greatest(F.lit(1), ((F.length("text") - TEXT_BYTES) / 2).cast("int"))
    part = F.substring(F.col("text"), middle, F.lit(TEXT_BYTES)).alias("part")
    texts: dict[str, list[str]] = {}
    rows = usable.filter(F.col("doc_id").isin(ids)).select("lang", part, F.xxhash64("doc_id").alias("place"))
    for row in rows.distinct().orderBy("place").collect() if ids else []:
        if row.part not in texts.setdefault(row.lang, []):
            texts[row.lang].append(row.part)
    return {lang: "\n".join(parts).encode()[:DICTIONARY_BYTES] for lang, parts in texts.items()}


def identify(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """``docs`` with a column ``language``: nearest, score and language.

    ``nearest`` is the language whose dictionary packs the text best (of equals the
    first by name), ``score`` its lead over the next as a share of the packed size,
    from 0 to 1. ``language`` is the same, but ``und`` where the lead is under
    ``least_margin``. Texts that are null or hold no letter are ``und`` with score 0.
    A column ``language`` in ``docs`` is replaced; all else stays.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("language")
    names = sorted(dictionaries)
    has_letter = regex.compile(r"\p{L}").search

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packers = []
        for name in names:
            content = zstandard.ZstdCompressionDict(dictionaries[name], dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            content.precompute_compress(level=LEVEL)
            packers.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=content, write_content_size=False).compress)
        for part in small_batches(batches, "text"):
            found = []
            for text in part.column("text").to_pylist():
                if not packers or text is None or not has_letter(text):
                    found.append((UNKNOWN, 0.0, UNKNOWN))
                    continue
                data = text.encode()
                sizes = np.array([len(pack(data)) for pack in packers], float)
                best = int(sizes.argmin())
                rest = np.delete(sizes, best)
                lead = float(1 - sizes[best] / rest.min()) if len(rest) else 1.0
                found.append((names[best], lead, names[best] if lead >= least_margin else UNKNOWN))
            columns = zip(*found, strict=True)
            kinds = (pa.string(), pa.float64(), pa.string())
            fields = [pa.array(values, kind) for values, kind in zip(columns, kinds, strict=True)]
            results = pa.StructArray.from_arrays(fields, ["nearest", "score", "language"])
            yield part.append_column("language", results)

    kind = "struct<nearest: string, score: double, language: string>"
    return docs.mapInArrow(scan, docs.withColumn("language", F.lit(None).cast(kind)).schema)
