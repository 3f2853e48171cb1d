"""Token files: the ids of many documents in one array, with Elias-Fano coded boundaries.

A file holds the ids as little-endian integers of 2 or 4 bytes, two Elias-Fano
sequences (the end of each document in that array and the documents' own ids,
less the smallest), and a foot (``FOOT``). So ids are written as they come and
read where they are wanted, never all at once. Documents lie in ascending id
order, within a file and from one file to the next.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.llm.elias_fano import EliasFano, encoded
from estatelake.llm.memory import freed_after
from estatelake.llm.scratch import stored
from estatelake.llm.units import UnitEncoder, byte_level_cuts
from estatelake.llm.wordhash import text_blocks

#: Mark, bytes per id, documents without an id, smallest id, number of ids.
FOOT = "<4sBQqQ"
MARK = b"TOKS"
#: Text that a task encodes at once; its arrays take many times that.
BLOCK_BYTES = 500_000


def borders(width: int, ends: np.ndarray, docs: np.ndarray, nameless: int) -> bytes:
    """What follows the ids in a token file; ``docs`` are the rising ids of all documents after the ``nameless`` first."""
    least = int(docs[0]) if len(docs) else 0
    return encoded(ends) + encoded(docs - least) + struct.pack(FOOT, MARK, width, nameless, least, int(ends[-1]))


class TokenFile:
    """An open token file; ``tokens(i)`` reads the ids of document ``i`` alone."""

    def __init__(self, file: pa.NativeFile):
        self.file, foot = file, file.size() - struct.calcsize(FOOT)
        mark, self.width, self.nameless, self.least, n = struct.unpack(FOOT, file.read_at(struct.calcsize(FOOT), max(0, foot)))
        if mark != MARK:
            raise ValueError("not a token file")
        data = file.read_at(foot - n * self.width, n * self.width)
        self.ends = EliasFano(data)
        self.docs = EliasFano(data, self.ends.end)

    def __len__(self) -> int:
        return len(self.ends)

    def doc_id(self, i: int) -> int | None:
        return None if i < self.nameless else self.docs[i - self.nameless] + self.least

    def tokens(self, i: int) -> np.ndarray:
        return self.ids(self.ends[i - 1] if i else 0, self.ends[i])

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from place ``start`` to before ``end`` in the array of all documents."""
        return np.frombuffer(self.file.read_at((end - start) * self.width, start * self.width), f"<u{self.width}")


def write_token_files(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, file_bytes: int = 128_000_000,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts, put ``end_id`` after each, and write the ids to token files in ``folder``.

    ``id_column`` must hold integers; rows with a null id come first, repeated
    ids stay side by side. Null texts count as empty. A special token written out
    in a text gets its own id, as the tokenizer does it by default. Each file
    takes about ``file_bytes`` of text.
    ``folder`` is one that all executors reach. A task that runs again writes a
    new file, and only files of finished tasks are listed in the result:
    ``file``, ``n_docs``, ``n_tokens`` and ``start``, the ids in all files before.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(max(1, -(-total // file_bytes)), "id").sortWithinPartitions("id")
    with open(tokenizer_path, encoding="utf-8") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())
    files = stored(ordered.mapInArrow(freed_after(_written(model, _uri(folder), end_id)), "part int, file string, n_docs bigint, n_tokens bigint"))
    # One row per file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", "n_docs", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read the documents of the listed files: ``doc_id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids``, little-endian unsigned 32-bit integers."""
    spread = files.select("file", "start").repartition("file")
    return spread.mapInArrow(freed_after(_read), "doc_id bigint, start bigint, n_tokens bigint, ids binary")


def _uri(folder: str) -> str:
    """Hadoop writes local paths as ``file:/x``; Arrow wants ``file:///x``."""
    return f"file://{folder[5:]}" if folder.startswith("file:/") and not folder.startswith("file://") else folder


def _holding(texts: pa.Array, words: list[str]) -> dict[int, str]:
    """The texts that hold one of ``words``, by their place."""
    places = {i for word in words for i in pc.indices_nonzero(pc.match_substring(texts, word).fill_null(False)).to_pylist()}
    return {i: texts[i].as_py() for i in sorted(places)}


def _written(model, folder: str, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(model.value)
        added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
        encode = UnitEncoder(lambda units: [e.ids for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)], byte_level_cuts)
        kind = np.dtype("<u2" if max(tokenizer.get_vocab_size(), end_id + 1) <= 2**16 else "<u4")

        def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            ids, counts = encode(texts)
            # Tokens added to the vocabulary are looked for in the whole text, so units don't do for these.
            marked = _holding(texts, added)
            if marked:
                each = np.split(ids, np.cumsum(counts)[:-1])
                for i, text in marked.items():
                    each[i] = np.array(tokenizer.encode(text, add_special_tokens=False).ids, ids.dtype)
                ids, counts = np.concatenate(each), np.array([len(e) for e in each])
            return np.insert(ids.astype(kind), np.cumsum(counts), end_id), counts + 1

        blocks = (block for batch in batches for block in text_blocks(batch, "text", BLOCK_BYTES))
        first = next(blocks, None)
        if first is None:
            return
        sizes, docs, nameless = [], [], 0
        place, path = pyarrow.fs.FileSystem.from_uri(folder)
        place.create_dir(path, recursive=True)
        name = f"{uuid.uuid4().hex}.tokens"
        with place.open_output_stream(f"{path}/{name}") as out:
            for block in chain([first], blocks):
                ids, counts = tokens(block["text"])
                out.write(ids.tobytes())
                sizes.append(counts)
                docs.append(block["id"].drop_null().to_numpy())
                nameless += block["id"].null_count
            ends = np.cumsum(np.concatenate(sizes))
            out.write(borders(kind.itemsize, ends, np.concatenate(docs), nameless))
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "file": f"{folder}/{name}", "n_docs": len(ends), "n_tokens": int(ends[-1])}],
                                         pa.schema([("part", pa.int32()), ("file", pa.string()), ("n_docs", pa.int64()), ("n_tokens", pa.int64())]))

    return run


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
            place, path = pyarrow.fs.FileSystem.from_uri(name)
            with place.open_input_file(path) as f:
                found = TokenFile(f)
                ends = found.ends.all()
                starts = np.concatenate(([0], ends[:-1]))
                docs = pa.concat_arrays([pa.nulls(found.nameless, pa.int64()), pa.array(found.docs.all() + found.least)])
                for first in range(0, len(ends), 1000):
                    some = slice(first, first + 1000)
                    near = starts[some] - starts[first]
                    ids = found.ids(starts[first], ends[some][-1]).astype("<u4")
                    each = [ids[a:a + n].tobytes() for a, n in zip(near, ends[some] - starts[some])]
                    yield pa.RecordBatch.from_arrays(
                        [docs[some], pa.array(start + starts[some]), pa.array(ends[some] - starts[some]), pa.array(each, pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
