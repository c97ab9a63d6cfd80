"""SentencePiece encoding and decoding of whole texts through a lattice of pieces."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lojaflow.llm.tokens import SpanHashes, runs, text_blocks

#: What stands for a blank in pieces.
BLANK = "▁"


#: Texts that are copied and encoded at once.
ENCODED = 200
#: Encoded words that a Python worker keeps for later texts.
KEPT_WORDS = 300_000


@dataclass
class KnownWords:
    """Encoded words by ascending hash: word i has counts[i] ids from place first[i] on."""

    hashes: np.ndarray
    first: np.ndarray
    counts: np.ndarray
    ids: np.ndarray


@dataclass
class PieceTable:
    """The pieces of a BPE model: sorted hashes with ids and ranks, their bytes by id, and the ids of single bytes.

    joined[a, b] is true if a character that ends with byte a is followed by one that begins with b in any piece.
    Elsewhere no piece can lie across, so texts may be divided there without changing their encoding.
    """

    hashes: np.ndarray
    ids: np.ndarray
    ranks: np.ndarray
    longest: int
    data: np.ndarray
    offsets: np.ndarray
    byte_ids: np.ndarray
    joined: np.ndarray
    sieve: np.ndarray
    words: KnownWords | None = None

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place in the sorted table of each hash, or -1."""
        at = np.full(len(hashes), -1)
        likely = np.flatnonzero(self.sieve[(hashes >> np.uint64(42)).astype(np.int64)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        at[likely] = np.where(self.hashes[place] == hashes[likely], place, -1)
        return at


def load_pieces(model_file: str) -> PieceTable:
    """Read the pieces of a SentencePiece BPE model with byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    texts, byte_ids, usable = [], np.zeros(256, np.int32), []
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            byte_ids[int(piece[3:5], 16)] = i
            texts.append(bytes([int(piece[3:5], 16)]))
        elif model.is_control(i) or model.is_unknown(i) or model.is_unused(i):
            texts.append(b"")
        else:
            texts.append(piece.encode())
            usable.append(i)
    offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
    data = np.frombuffer(b"".join(texts), np.uint8)
    ids = np.array(usable)
    hashes = SpanHashes(data).of(offsets[ids], offsets[ids + 1])
    order = np.argsort(hashes)
    joined = np.zeros((256, 256), bool)
    inner = np.ones(len(data), bool)
    inner[offsets[:-1][offsets[:-1] < len(data)]] = False
    inner &= (data & 0xC0) != 0x80
    at = np.flatnonzero(inner)
    joined[data[at - 1], data[at]] = True
    sieve = np.zeros(1 << 22, bool)
    sieve[(hashes >> np.uint64(42)).astype(np.int64)] = True
    ranks = np.array([-model.get_score(i) for i in usable])
    longest = max(len(model.id_to_piece(i)) for i in usable)
    return PieceTable(hashes[order], ids[order], ranks[order], longest, data, offsets, byte_ids, joined, sieve)


def _merge_ties(ties: dict[tuple[int, int], int], following: np.ndarray, alive: np.ndarray, symbol: np.ndarray) -> None:
    """Merge pairs of symbols into pieces of the last rank, which runs of blanks share: always the leftmost pair first."""
    done = -1
    for begin in sorted({a for a, _ in ties}):
        if begin <= done or not alive[begin]:
            continue
        left, at = [], begin
        while True:
            after = int(following[at])
            if left and (left[-1], after) in ties:
                alive[at] = False
                at = left.pop()
            elif after < len(alive) and (at, int(following[after])) in ties:
                alive[after] = False
                after = int(following[after])
            elif after < len(alive) and any((after, after + n) in ties for n in (2, 3)):
                left.append(at)
                at = after
                continue
            else:
                break
            following[at] = after
            symbol[at] = ties[at, after]
        done = at


def _segments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: PieceTable) -> tuple[np.ndarray, np.ndarray]:
    """The piece ids of each word, a span of data, one word after another, and how many each word has.

    All substrings of bounded length are joined to the piece table. The edges found are grouped by word and folded in the
    order of their ranks: an edge over exactly two of the word's current symbols makes them one. So every word ends with
    the symbols that merging the best pair again and again would give.
    """
    hashes = SpanHashes(data)
    lengths = ends - starts
    bytes_at = runs(starts, lengths)
    first_byte = (data[bytes_at] & 0xC0) != 0x80
    begin = bytes_at[first_byte]
    word = np.repeat(np.arange(len(starts)), lengths)[first_byte]
    n = len(begin)
    follows = np.append(begin[1:], 0)
    last = np.append(word[1:] != word[:-1], True) if n else np.zeros(0, bool)
    follows[last] = ends[word[last]]
    single = table.find(hashes.of(begin, follows))
    edges = []
    open_places = np.arange(n)
    for size in range(2, table.longest + 1):
        open_places = open_places[open_places + size <= n]
        open_places = open_places[word[open_places + size - 1] == word[open_places]]
        if not len(open_places):
            break
        found = table.find(hashes.of(begin[open_places], follows[open_places + size - 1]))
        hit = np.flatnonzero(found >= 0)
        edges.append((open_places[hit], open_places[hit] + size, found[hit]))
    start, end, piece = (np.concatenate(x) for x in zip(*edges)) if edges else (np.zeros(0, int),) * 3
    order = np.lexsort((start, table.ranks[piece], word[start]))
    start, end, piece = start[order], end[order], piece[order]
    tied = table.ranks[piece] == table.ranks.max()
    ties = {(a, b): p for a, b, p in zip(start[tied].tolist(), end[tied].tolist(), piece[tied].tolist())}
    start, end, piece = start[~tied], end[~tied], piece[~tied]
    counts = np.bincount(word[start], minlength=len(starts)) if len(start) else np.zeros(len(starts), int)
    first = np.cumsum(counts) - counts
    by_count = np.argsort(-counts, kind="stable")
    sorted_counts = -counts[by_count]
    following = np.arange(1, n + 2)
    symbol, alive = single.copy(), np.ones(n, bool)
    for k in range(int(counts.max(initial=0))):
        edge = first[by_count[: np.searchsorted(sorted_counts, -k, "left")]] + k
        a, b = start[edge], end[edge]
        middle = following[a]
        merge = alive[a] & (middle < b)
        merge[merge] = following[middle[merge]] == b[merge]
        a, b, middle = a[merge], b[merge], middle[merge]
        alive[middle] = False
        following[a] = b
        symbol[a] = piece[edge[merge]]
    _merge_ties(ties, following, alive, symbol)
    kept = np.flatnonzero(alive)
    known = symbol[kept] >= 0
    wide = np.where(known, 1, follows[kept] - begin[kept])  # an unknown character is written byte by byte
    place = np.cumsum(wide) - wide
    ids = np.zeros(int(wide.sum()), np.int32)
    ids[place[known]] = table.ids[symbol[kept[known]]]
    ids[runs(place[~known], wide[~known])] = table.byte_ids[data[runs(begin[kept[~known]], wide[~known])]]
    return ids, np.bincount(word[kept], wide, len(starts)).astype(np.int64)


def encode_texts(texts: pa.Array, table: PieceTable) -> Iterator[pa.Array]:
    """Lists of piece ids, for some texts after others. Each different word of a block is looked up once."""
    texts = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), " ", BLANK)
    blank, empty = (pa.scalar(x, pa.large_string()) for x in (BLANK, ""))
    texts = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(blank, texts, empty))
    for block in text_blocks(texts, 500_000):
        data = block.data
        apart = np.zeros(len(data) + 1, bool)
        if len(data):
            apart[1:-1] = ~table.joined[data[:-1], data[1:]] & ((data[1:] & 0xC0) != 0x80)
            apart[block.offsets] = True
        cuts = np.flatnonzero(apart)
        starts, ends = (cuts[:-1], cuts[1:]) if len(data) else (cuts[:0],) * 2
        hashes, example, which = np.unique(SpanHashes(data).of(starts, ends), return_index=True, return_inverse=True)
        words = table.words or KnownWords(*(np.zeros(0, t) for t in (np.uint64, np.int64, np.int64, np.int32)))
        new = np.ones(len(hashes), bool)
        if len(words.hashes):
            new = words.hashes[np.minimum(np.searchsorted(words.hashes, hashes), len(words.hashes) - 1)] != hashes
        ids, counts = _segments(data, starts[example[new]], ends[example[new]], table)
        first = len(words.ids) + np.cumsum(counts) - counts
        place = np.searchsorted(words.hashes, hashes[new])
        words = KnownWords(
            *(np.insert(old, place, more) for old, more in zip((words.hashes, words.first, words.counts), (hashes[new], first, counts))), np.append(words.ids, ids)
        )
        if len(words.hashes) <= KEPT_WORDS:
            table.words = words
        own = np.searchsorted(words.hashes, hashes)
        first, counts, ids = words.first[own], words.counts[own], words.ids
        lists = np.concatenate([[0], np.cumsum(counts[which])])[np.searchsorted(starts, block.offsets)]
        yield pa.ListArray.from_arrays(pa.array(lists, pa.int32()), pa.array(ids[runs(first[which], counts[which])]))


def decode_ids(lists: pa.Array, table: PieceTable) -> pa.Array:
    """The texts of lists of piece ids; null for a null list."""
    ids = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    sizes = (table.offsets[1:] - table.offsets[:-1])[ids]
    data = table.data[runs(table.offsets[ids], sizes)]
    counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    texts = pa.LargeStringArray.from_buffers(len(lists), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data)))
    texts = pc.utf8_slice_codeunits(pc.replace_substring(texts, BLANK, " "), 1)
    return pc.if_else(pc.is_null(lists), None, texts).cast(pa.string())


def _list_blocks(lists: pa.ListArray, size: int = 500_000) -> Iterator[pa.ListArray]:
    """Divide lists into slices of about size elements, so that decoding needs memory for one slice at a time."""
    ends = lists.offsets.to_numpy()
    row = 0
    while row < len(lists):
        end = max(row + 1, int(np.searchsorted(ends, ends[row] + size, "right")) - 1)
        yield lists.slice(row, end - row)
        row = end


def encode(docs: DataFrame, table: PieceTable) -> DataFrame:
    """The documents with column pieces, the piece ids of the whole text; none for a null or empty text.

    A text begins with a blank piece as the model expects. A column of that name is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("array<int>")
    def pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            few = (texts.slice(start, ENCODED) for start in range(0, len(texts), ENCODED))
            yield pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *(part for some in few for part in encode_texts(some, shared.value))])

    return docs.withColumn("pieces", pieces("text"))


def decode(encoded: DataFrame, table: PieceTable) -> DataFrame:
    """The rows with column text, what their pieces say. It equals the encoded text, but a null text comes back empty and
    the character U+2581 as a blank. A column of that name is replaced."""
    shared = encoded.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("string")
    def text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            yield pa.concat_arrays([pa.array([], pa.string()), *(decode_ids(part, shared.value) for part in _list_blocks(lists))])

    return encoded.withColumn("text", text("pieces"))


def encode_and_decode(docs: DataFrame, table: PieceTable) -> DataFrame:
    """The documents with column pieces as from ``encode`` and column restored, its text as from ``decode``.

    Both are done in one pass, a few texts at a time, so each task needs one Python worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(table)

    @F.arrow_udf("struct<pieces:array<int>,restored:string>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            pieces, restored = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.string())]
            for start in range(0, len(texts), ENCODED):
                for part in encode_texts(texts.slice(start, ENCODED), shared.value):
                    pieces.append(part)
                    restored += [decode_ids(lists, shared.value) for lists in _list_blocks(part)]
            yield pa.StructArray.from_arrays([pa.concat_arrays(pieces), pa.concat_arrays(restored)], ["pieces", "restored"])

    encoded = docs.withColumn("_both", both("text"))
    return encoded.withColumns({"pieces": F.col("_both.pieces"), "restored": F.col("_both.restored")}).drop("_both")
