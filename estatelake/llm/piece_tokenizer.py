"""Encode and decode texts with SentencePiece models through the tokenizers library."""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from estatelake.llm.memory import freed_after
from estatelake.llm.scratch import unused_name
from estatelake.llm.units import UnitEncoder, vocabulary_cuts
from estatelake.llm.wordhash import text_blocks

MARKER = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6


@dataclass
class PieceModel:
    """What encoding and decoding need of a model file.

    ``tokenizer`` is the rebuilt tokenizer as JSON, for texts that got the
    leading space of ``prefix`` already. ``apart`` says whether nothing but the
    pieces decides on the ids, so that parts which no piece joins can be encoded
    one by one. ``pieces`` are the bytes that each id stands for.
    """

    source: bytes
    tokenizer: str
    prefix: bool
    apart: bool
    pieces: list[bytes]


def piece_model(path: str) -> PieceModel:
    """Rebuild the tokenizer of a SentencePiece file, of kind BPE or unigram."""
    from sentencepiece import sentencepiece_model_pb2
    from tokenizers import AddedToken, Regex, Tokenizer, models, normalizers

    with open(path, "rb") as f:
        source = f.read()
    proto = sentencepiece_model_pb2.ModelProto.FromString(source)
    pieces, rules, trained = proto.pieces, proto.normalizer_spec, proto.trainer_spec
    unknown = next((i for i, p in enumerate(pieces) if p.type == UNKNOWN), 0)
    if trained.model_type == trained.UNIGRAM:
        model = models.Unigram([(p.piece, p.score) for p in pieces], unknown, trained.byte_fallback)
    elif trained.model_type == trained.BPE:
        vocabulary = {p.piece: i for i, p in enumerate(pieces)}
        model = models.BPE(vocabulary, _merges(pieces), unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=trained.byte_fallback)
    else:
        raise ValueError("only BPE and unigram models are supported")
    tokenizer = Tokenizer(model)
    steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if steps and rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", MARKER)])
    own = [AddedToken(p.piece, normalized=False) for p in pieces if p.type == USER_DEFINED]
    tokenizer.add_tokens(own)
    return PieceModel(source, tokenizer.to_str(), rules.add_dummy_prefix and not steps, not (steps or own), [_bytes(p) for p in pieces])


def _merges(pieces) -> list[tuple[str, str]]:
    """All ways to join two pieces into a third, the best-scored result first."""
    known = {p.piece: p.score for p in pieces if p.type in (NORMAL, USER_DEFINED)}
    found = [(-score, piece[:k], piece[k:]) for piece, score in known.items() for k in range(1, len(piece)) if piece[:k] in known and piece[k:] in known]
    return [(a, b) for _, a, b in sorted(found, key=lambda m: m[0])]


def _bytes(piece) -> bytes:
    if piece.type == BYTE:
        return bytes([int(piece.piece[1:-1], 16)])
    return b"" if piece.type == CONTROL else " ⁇ ".encode() if piece.type == UNKNOWN else piece.piece.replace(MARKER, " ").encode()


def encoded_pieces(docs: DataFrame, model: PieceModel, checked: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode whole texts: ``id_column``, ``ids`` (array of int), ``n_ids`` and ``verified``.

    Null counts as empty and has no ids. In each block of texts, ``checked`` ones,
    drawn by a hash of the text, are also encoded by the SentencePiece library:
    ``verified`` says whether its ids are the same, and is null for the others.
    Where any differ, the whole block gets that library's ids. The tokenizers library uses ``RAYON_NUM_THREADS``
    threads in each task, two by default. Other columns are ignored.
    """
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(freed_after(_encoded(shared, checked)), f"id {kind}, ids array<int>, n_ids bigint, verified boolean").withColumnRenamed("id", id_column)


def decoded_pieces(encoded: DataFrame, model: PieceModel, ids_column: str = "ids") -> DataFrame:
    """Add ``text``, what the ids of each row stand for, to ``encoded``. A null array gives the empty text.

    If ``encoded`` has a column of that name, the new one starts with an underscore.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(vars(model))
    name = unused_name(encoded, "text")
    return encoded.mapInArrow(freed_after(_decoded(shared, ids_column, name)), StructType([*encoded.schema, StructField(name, StringType())]))


def _encoded(shared, checked: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        # Every thread keeps memory of its own, and tasks share the machine's cores anyway.
        os.environ.setdefault("RAYON_NUM_THREADS", "2")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        model = PieceModel(**shared.value)
        tokenizer = Tokenizer.from_str(model.tokenizer)
        original = SentencePieceProcessor(model_proto=model.source)

        def unit_ids(units: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(units, add_special_tokens=False)]

        encode = UnitEncoder(unit_ids, vocabulary_cuts(model.pieces) if model.apart else None, most_units=200_000)
        for batch in batches:
            for block in text_blocks(batch, "text", 500_000):
                texts = block["text"].fill_null("").to_pylist()
                # The marker written in a text stands for a space, as in the original library.
                spaced = [(f" {t}" if t and model.prefix else t).replace(MARKER, " ") for t in texts]
                ids, counts = encode(pa.array(spaced, pa.large_string()))
                ids = np.split(ids, np.cumsum(counts)[:-1])
                verified = [None] * len(texts)
                for i in sorted(range(len(texts)), key=lambda i: crc32(texts[i].encode()))[:checked]:
                    verified[i] = np.array_equal(original.encode(texts[i]), ids[i])
                if False in verified:
                    ids = [np.array(original.encode(text), np.int32) for text in texts]
                yield pa.RecordBatch.from_arrays(
                    [block["id"], pa.array(ids, pa.list_(pa.int32())), pa.array(map(len, ids), pa.int64()), pa.array(verified, pa.bool_())],
                    ["id", "ids", "n_ids", "verified"])

    return run


def _decoded(shared, column: str, name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = PieceModel(**shared.value)
        data = np.frombuffer(b"".join(model.pieces), np.uint8)
        sizes = np.array([len(p) for p in model.pieces])
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                block = batch.slice(first, 200)
                ids, counts = block[column].flatten().to_numpy(), block[column].value_lengths().fill_null(0).to_numpy()
                ends = np.concatenate(([0], np.cumsum(sizes[ids])))
                raw = data[np.repeat(starts[ids] - ends[:-1], sizes[ids]) + np.arange(ends[-1])].tobytes()
                borders = ends[np.concatenate(([0], np.cumsum(counts)))].tolist()
                texts = (raw[a:b].decode("utf-8", "replace") for a, b in zip(borders[:-1], borders[1:]))
                yield pa.RecordBatch.from_arrays([*block.columns, pa.array([t.removeprefix(" ") for t in texts], pa.string())], [*block.schema.names, name])

    return run
