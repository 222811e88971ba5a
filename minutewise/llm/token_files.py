"""Token files: flat unsigned integers with 64-bit document offsets, read by memory mapping.

A folder of token files holds, for each shard of the corpus in document order,

- ``<name>.ids``: the token ids of all its documents, one after the other, as little-endian
  unsigned integers of 16 bits where the vocabulary allows it and of 32 bits otherwise;
- ``<name>.offsets``: little-endian unsigned 64-bit integers, where each document starts within
  the shard, and the shard's length at the end;
- ``<name>.keys``: the documents' keys as an Arrow file;

and a Parquet table ``manifest`` with one row per shard. A shard's base, the number of ids before
it, is the running sum of the lengths in the manifest, so shards are written without waiting for
each other. A task that runs again writes files of another name, and the manifest names only
those of the attempt that Spark committed.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from minutewise.functions.shipping import ship_package
from minutewise.llm.words import returns_memory, split_words, text_slices

#: Words whose ids are remembered in each of two generations, and words encoded in one call.
MEMO_WORDS = 400_000
CALL_WORDS = 512
SLICE_BYTES = 2 << 20
MANIFEST_SCHEMA = "shard long, name string, width int, n_docs long, n_tokens long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long, shard long"


class Encoder:
    """Encodes texts with a tokenizer file and puts ``end_id`` behind each.

    With ``by_word`` each distinct word is encoded once and its ids are reused. That gives the same
    ids only for tokenizers that ignore case, drop white space and never look across it.
    """

    def __init__(self, tokenizer_file: str, end_id: int, by_word: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.end_id, self.by_word = end_id, by_word
        largest = max(self.tokenizer.get_vocab_size(with_added_tokens=True) - 1, end_id)
        self.width = 2 if largest < 1 << 16 else 4
        # Special tokens count as written, so texts that may hold one keep their case.
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = os.path.commonprefix([token.content for token in added.values()])
        self.between, self.between_id = self._rare_word(added) if by_word else (None, None)
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _rare_word(self, added: dict) -> tuple[str | None, int | None]:
        """The last word of the vocabulary that is encoded as one id, and that id. Later entries are rarer."""
        size = self.tokenizer.get_vocab_size(with_added_tokens=True)
        for token in range(size - 1, max(size - 1000, 0), -1):
            # Its entry may carry a mark of where words begin or end.
            word = "" if token in added else max(re.findall("[a-z]+", self.tokenizer.id_to_token(token) or ""), key=len, default="")
            if word and self.tokenizer.encode(word, add_special_tokens=False).ids == [token]:
                return word, token
        return None, None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has."""
        if self.by_word:
            return self._encode_words(texts)
        found = self.tokenizer.encode_batch([t or "" for t in texts.to_pylist()], add_special_tokens=False)
        ids = [[*x.ids, self.end_id] for x in found]
        return (np.fromiter((i for x in ids for i in x), dtype=f"<u{self.width}"),
                np.fromiter(map(len, ids), dtype=np.int64, count=len(ids)))

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        special = pc.any(pc.match_substring(texts, self.special)).as_py()
        words = split_words(texts, lower=not special)
        # One more entry stands for the end of a document.
        pieces = [*self._ids_of(words.distinct), np.array([self.end_id], dtype=f"<u{self.width}").tobytes()]
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces)) // self.width
        table = np.frombuffer(b"".join(pieces), dtype=f"<u{self.width}")
        ends = np.cumsum(words.counts + 1) - 1
        is_word = np.ones(len(words.index) + len(texts), dtype=bool)
        is_word[ends] = False
        entries = np.full(len(is_word), len(pieces) - 1, dtype=np.int64)
        entries[is_word] = words.index
        counts = lengths[entries]
        starts = (np.cumsum(lengths) - lengths)[entries]
        shift = np.repeat(starts - (np.cumsum(counts) - counts), counts)
        ids = table[shift + np.arange(len(shift))]
        per_text = np.add.reduceat(counts, ends - words.counts) if len(texts) else counts
        return ids, per_text


    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Each word's ids; those of words met lately are remembered."""
        if len(self.recent) > MEMO_WORDS:
            self.recent, self.older = {}, self.recent
        missing = [word for word in words if word not in self.recent]
        self.recent.update((word, self.older[word]) for word in missing if word in self.older)
        new = [word for word in missing if word not in self.older]
        for start in range(0, len(new), CALL_WORDS):
            some = new[start:start + CALL_WORDS]
            self.recent.update(zip(some, self._encode_new(some), strict=True))
        return [self.recent[word] for word in words]

    def _encode_new(self, words: list[str]) -> list[bytes]:
        """Encode words as one text with a rare word between them, which costs less than one by one.

        If one of the words holds the rare word's id as well, they are encoded one by one.
        """
        if self.between is not None:
            text = f" {self.between} ".join(words)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=f"<u{self.width}")
            ends = np.flatnonzero(ids == self.between_id)
            if len(ends) == len(words) - 1:
                packed, ends = ids.tobytes(), ends * self.width
                starts = [0, *(ends + self.width).tolist()]
                return [packed[a:b] for a, b in zip(starts, [*ends.tolist(), len(packed)], strict=True)]
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return [np.array(one.ids, dtype=f"<u{self.width}").tobytes() for one in found]


def worker_encoder(tokenizer_file: str, end_id: int, by_word: bool) -> Encoder:
    """This worker process's encoder, which keeps the words it has met from task to task.

    Task code is sent along with each task, so its own global names last for that task only; the
    tokenizers module stays as long as the process.
    """
    import tokenizers

    encoders = vars(tokenizers).setdefault("minutewise_encoders", {})
    key = (tokenizer_file, end_id, by_word)
    if key not in encoders:
        encoders.clear()
        encoders[key] = Encoder(*key)
    return encoders[key]


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The store that holds a path, with memory mapping where the path is a mounted folder."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    store, inside = pafs.FileSystem.from_uri(path)
    return (pafs.LocalFileSystem(use_mmap=True) if isinstance(store, pafs.LocalFileSystem) else store), inside


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int,
                      by_word: bool = False) -> None:
    """Encode ``docs`` (doc_id long, text) and write them to a new folder in ascending doc_id order.

    A null or empty text has the end id alone. Null keys come first; documents with the same key
    are ordered by text. No documents give a manifest without rows.
    """
    ship_package()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        name = f"part-{uuid.uuid4().hex}"
        store, folder = file_system(path)
        total, offsets = 0, [np.zeros(1, dtype="<u8")]
        for batch in batches:
            if encoder is None:
                encoder = worker_encoder(tokenizer_file, end_id, by_word)
                store.create_dir(folder, recursive=True)
                ids_out = store.open_output_stream(f"{folder}/{name}.ids")
                keys_out = store.open_output_stream(f"{folder}/{name}.keys")
                keys = pa.ipc.new_file(keys_out, pa.schema([batch.schema.field("doc_id")]))
            for part in text_slices(batch, SLICE_BYTES):
                ids, counts = encoder.encode(part.column("text"))
                ids_out.write(ids.tobytes())
                keys.write_batch(part.select(["doc_id"]))
                offsets.append((total + np.cumsum(counts)).astype("<u8"))
                total += len(ids)
        if encoder is not None:
            keys.close()
            keys_out.close()
            ids_out.close()
            with store.open_output_stream(f"{folder}/{name}.offsets") as out:
                out.write(np.concatenate(offsets).tobytes())
            yield pa.RecordBatch.from_pydict({
                "shard": [TaskContext.get().partitionId()], "name": [name],
                "width": pa.array([encoder.width], pa.int32()),
                "n_docs": [sum(map(len, offsets)) - 1], "n_tokens": [total],
            })

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(returns_memory(write), MANIFEST_SCHEMA).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of token files back: one row per document, in no particular order.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32 (of its ids as
    little-endian unsigned 32-bit integers) and shard.
    """
    ship_package()
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = manifest.withColumn("base", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, folder = file_system(path)
        for shard in (row for batch in batches for row in batch.to_pylist()):
            def mapped(kind: str, name: str = shard["name"]) -> pa.NativeFile:
                return store.open_input_file(f"{folder}/{name}.{kind}")

            with mapped("ids") as ids_file, mapped("offsets") as offsets_file, mapped("keys") as keys_file:
                ids = np.frombuffer(ids_file.read_buffer(), dtype=f"<u{shard['width']}")
                offsets = np.frombuffer(offsets_file.read_buffer(), dtype="<u8").astype(np.int64)
                keys = pa.ipc.open_file(keys_file)
                at = 0
                for k in range(keys.num_record_batches):
                    doc_ids = keys.get_batch(k).column(0)
                    cuts = offsets[at:at + len(doc_ids) + 1]
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                    yield pa.RecordBatch.from_pydict({
                        "doc_id": doc_ids, "start": shard["base"] + cuts[:-1], "n_tokens": np.diff(cuts),
                        "ids_crc32": pa.array(sums, pa.int64()),
                        "shard": np.full(len(doc_ids), shard["shard"]),
                    })
                    at += len(doc_ids)

    tasks = max(1, manifest.count())
    return shards.repartition(tasks).mapInArrow(read, DOCUMENT_SCHEMA)
