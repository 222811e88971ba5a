"""Byte-level BPE: texts to token ids and back.

The merges of a rank file are compiled into a transducer that reads a piece of text byte by byte and
writes tokens. Two tokens may stand side by side in a result exactly if no merge joins them across
their border, and a row of tokens is the right one if all its neighbours may. So a reader that does not yet
know where the next token ends follows all rows that are still possible, one for each place where the
last token may have begun, and writes what they agree on. It waits no longer than the longest token.
The sets of possible rows are the transducer's states; each is worked out when it is first met.

Decoding puts the tokens' bytes together and reads them with an incremental UTF-8 decoder, so a
character may be spread over tokens and tokens may arrive in any portions.
"""

from __future__ import annotations

import base64
import codecs
import gc
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from minutewise.functions.shipping import ship_package
from minutewise.llm.words import kept_by_worker, returns_memory, text_slices, without_collector

#: What is encoded separately: {S}, {L} and {N} stand for white space, letters and numbers.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
#: States that a worker remembers. Beyond that it starts afresh, which costs time only.
MAX_STATES = 250_000
#: Tokens decoded in one portion.
PORTION = 1 << 16


@dataclass(frozen=True)
class Merges:
    """A vocabulary: each token's bytes, and the two tokens that it is merged from (None: a byte, or never made)."""

    ranks: dict[bytes, int]
    halves: dict[int, tuple[int, int]]
    classes: dict[str, str]

    @cached_property
    def pairs(self) -> dict[tuple[int, int], int]:
        return {pair: token for token, pair in self.halves.items()}

    def may_follow(self, left: int, right: int) -> bool:
        """Whether merging leaves ``left`` and ``right`` apart when they stand side by side.

        Goes back in time by undoing the latest merge at the border, and looks whether the tokens that met there
        then would have merged earlier. Of equal merges the left one comes first.
        """
        before = len(self.ranks) + 1
        while True:
            joined = self.pairs.get((left, right))
            if joined is not None and joined < before:
                return False
            left_halves, right_halves = self.halves.get(left), self.halves.get(right)
            if left_halves and (not right_halves or left > right):
                before, left = left, left_halves[1]
            elif right_halves:
                before, right = right + 1, right_halves[0]
            else:
                return True


def character_classes() -> dict[str, str]:
    """White space, letters and numbers as ranges for a pattern, by the Unicode tables that tiktoken has."""
    import tiktoken

    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    single = {bytes([i]): i for i in range(256)}
    classes = {}
    for name, pattern in (("S", r"\s"), ("L", r"\p{L}"), ("N", r"\p{N}")):
        coding = tiktoken.Encoding(name, pat_str=pattern, mergeable_ranks=single, special_tokens={})
        codes = np.array([ord(c) for c in coding.decode(coding.encode_ordinary(every))])
        cuts = np.flatnonzero(np.diff(codes) > 1)
        first, last = codes[np.concatenate([[0], cuts + 1])], codes[np.concatenate([cuts, [len(codes) - 1]])]
        classes[name] = "".join(f"\\U{a:08x}-\\U{b:08x}" for a, b in zip(first, last, strict=True))
    return classes


def read_merges(rank_file: str) -> Merges:
    """Compile a file of lines ``<token in base64> <rank>``; the ranks are the ids and the order of merging.

    As training leaves it, a token has a higher rank than those it is merged from.
    """
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    merges = Merges(ranks, {}, character_classes())
    pairs = merges.pairs
    for token, rank in sorted(ranks.items(), key=lambda entry: entry[1]):
        for cut in range(1, len(token)):
            left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
            # Under the earlier merges alone, the two halves that stay apart are those that this one joins.
            if left is None or right is None:
                continue
            made = all(len(half) == 1 or merges.halves.get(ranks[half]) for half in (token[:cut], token[cut:]))
            if made and merges.may_follow(left, right):
                merges.halves[rank] = (left, right)
                pairs[left, right] = rank
                break
    return merges


class Transducer:
    """Encodes pieces of text.

    A state maps each byte met there to the next state and the tokens that are then certain. Under ``ROWS`` it has the
    last certain token and then all rows of tokens that are still possible, each with the bytes begun after it;
    under ``END``, once it was needed, the tokens to write if the piece ends there.
    """

    ROWS, END = -1, -2

    def __init__(self, merges: Merges):
        self.merges = merges
        self.made = {token: rank for token, rank in merges.ranks.items() if len(token) == 1 or rank in merges.halves}
        # Maps to itself, so that equal beginnings are one object in all states.
        self.begun = {part: part for token in self.made for part in (token[:n] for n in range(1, len(token)))}
        self.states: dict[tuple, dict] = {}
        self.forget()

    def forget(self) -> None:
        """Start afresh. States lead to each other in circles, which only the collector can free."""
        if self.states:
            self.states.clear()
            self.start = None
            gc.collect()
        self.start = self.states.setdefault((None, b""), {self.ROWS: (None, b"")})

    def step(self, state: dict, byte: int) -> tuple[dict, tuple[int, ...]]:
        """The state after ``byte`` and the tokens that are now certain."""
        read, tokens, found = bytes([byte]), (), []
        last, *rows = state[self.ROWS]
        for part in rows:
            if type(part) is int:
                tokens += (part,)
                continue
            grown = part + read
            if grown in self.begun:
                found.append((tokens, self.begun[grown]))
            token = self.made.get(grown)
            if token is not None:
                before = tokens[-1] if tokens else last
                if before is None or self.merges.may_follow(before, token):
                    found.append(((*tokens, token), b""))
            tokens = ()
        first = found[0][0]
        shared = len(first)
        for tokens, _ in found:
            while tokens[:shared] != first[:shared]:
                shared -= 1
        certain = first[:shared]
        # The last certain token matters only to a row that has no later one.
        described = [None if all([len(tokens) > shared for tokens, _ in found]) else certain[-1] if certain else last]
        for tokens, begun in found:
            described += (*tokens[shared:], begun)
        described = tuple(described)
        after = self.states.get(described)
        if after is None:
            after = self.states[described] = {self.ROWS: described}
        state[byte] = after, certain
        return after, certain

    def end(self, state: dict) -> tuple[int, ...]:
        """The tokens of the one row with nothing begun after it."""
        _, *rows = state[self.ROWS]
        end = rows.index(b"")
        start = end
        while start and type(rows[start - 1]) is int:
            start -= 1
        state[self.END] = tokens = tuple(rows[start:end])
        return tokens

    def encode(self, piece: bytes, out: list[int]) -> None:
        """Append the piece's token ids. A piece that is itself in the vocabulary is one token, even if no merge makes it."""
        whole = self.merges.ranks.get(piece)
        if whole is not None:
            out.append(whole)
            return
        state = self.start
        for byte in piece:
            after = state.get(byte)
            state, certain = after if after else self.step(state, byte)
            if certain:
                out += certain
        tokens = state.get(self.END)
        out += self.end(state) if tokens is None else tokens


class Encoder:
    """Encodes texts. A space behind other text starts a new piece, so each distinct word is looked at once."""

    def __init__(self, merges: Merges):
        self.transducer = Transducer(merges)
        self.pieces = re.compile(re.sub(r"\{([SLN])\}", lambda name: merges.classes[name[1]], PIECES))

    def encode_units(self, units: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of parts of texts that no piece reaches across, and how many each has."""
        if len(self.transducer.states) > MAX_STATES:
            self.transducer.forget()
        ids, ends, encode = [], [0], self.transducer.encode
        for unit in units:
            # Letters behind one space at most are one piece.
            if unit.removeprefix(" ").isalpha():
                encode(unit.encode(), ids)
            else:
                for piece in self.pieces.findall(unit):
                    encode(piece.encode(), ids)
            ends.append(len(ids))
        return np.array(ids, dtype=np.int32), np.diff(ends)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: empty) in a row, and how many each text has."""
        if not len(texts):
            return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int64)
        words = pc.split_pattern(pc.fill_null(texts, ""), " ")
        per_text = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
        coded = words.flatten().dictionary_encode()
        distinct, index = coded.dictionary.to_pylist(), coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        first = np.cumsum(per_text) - per_text
        leads = np.zeros(len(index), dtype=bool)
        leads[first] = True

        # A word is joined to the one before if that is empty or ends in white space.
        open_ended = np.array([not word or word[-1].isspace() for word in distinct])[index]
        open_ended[first] &= np.array([bool(distinct[i]) for i in index[first]])
        starts = np.flatnonzero(leads | ~np.concatenate([[False], open_ended[:-1]]))
        sizes = np.diff(np.append(starts, len(index)))
        units = index[starts] + len(distinct) * leads[starts]
        joined = np.flatnonzero(sizes > 1)
        units[joined] = 2 * len(distinct) + np.arange(len(joined))

        used, units = np.unique(units, return_inverse=True)

        def unit_texts() -> Iterator[str]:
            for unit in used.tolist():
                if unit < len(distinct):
                    yield " " + distinct[unit]
                elif unit < 2 * len(distinct):
                    yield distinct[unit - len(distinct)]
                else:
                    group = joined[unit - 2 * len(distinct)]
                    at = starts[group]
                    yield " " * (not leads[at]) + " ".join(distinct[i] for i in index[at:at + sizes[group]])

        table, lengths = self.encode_units(unit_texts())
        counts = lengths[units]
        shift = np.repeat((np.cumsum(lengths) - lengths)[units] - (np.cumsum(counts) - counts), counts)
        return table[shift + np.arange(len(shift))], np.add.reduceat(counts, np.searchsorted(starts, first))


class TextStream:
    """Turns token ids that arrive in portions into text; a character that is not complete yet waits.

    Bytes that make no character give U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.decoder = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        return self.decoder.decode(b"".join(map(self.tokens.__getitem__, ids)))

    def close(self) -> str:
        return self.decoder.decode(b"", final=True)


def encode_texts(docs: DataFrame, merges: Merges) -> DataFrame:
    """(doc_id, ids) for each row of ``docs`` (doc_id, text), repeated rows included; a null text has no ids."""
    ship_package()
    shared = docs.sparkSession.sparkContext.broadcast(merges)
    name = f"byte pairs {uuid.uuid4().hex}"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept_by_worker(name, lambda: Encoder(shared.value))
        for batch in batches:
            for part in text_slices(batch):
                ids, counts = encoder.encode(part.column("text"))
                ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column("doc_id"), "ids": pa.ListArray.from_arrays(pa.array(ends), pa.array(ids))})

    return docs.select("doc_id", "text").mapInArrow(returns_memory(without_collector(encode)), "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, merges: Merges) -> DataFrame:
    """``encoded`` (doc_id, ids) with the ids' text; null ids give an empty text. An id that is no token is an error."""
    ship_package()
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in merges.ranks.items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = shared.value
        for batch in batches:
            texts = []
            for ids in batch.column("ids"):
                stream, ids = TextStream(tokens), (ids.values.to_numpy() if ids.is_valid else np.zeros(0, dtype=np.int32))
                parts = [stream.feed(ids[start:start + PORTION].tolist()) for start in range(0, len(ids), PORTION)]
                texts.append("".join([*parts, stream.close()]))
            yield pa.RecordBatch.from_pydict({**{name: batch.column(name) for name in ("doc_id", "ids")},
                                              "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(returns_memory(decode), "doc_id long, ids array<int>, text string")
