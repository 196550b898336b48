"""SentencePiece encoding and decoding of whole texts, by merge rounds over flat arrays.

A byte-pair model joins the best-ranked pair of neighbouring symbols of a text, the leftmost one among
equals, until no pair is left. Two characters that stand side by side in no piece can never be joined,
so a text falls apart into words that are independent of each other. Each distinct word of a block of
text is encoded once: all words lie behind each other in one symbol array, and every round joins the
best pair of each word at the same time.
"""

from __future__ import annotations

import codecs
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailfold.llm.words import row_blocks, text_bytes

#: Bytes of text encoded at once; bounds the temporary arrays, also for longer texts.
BLOCK_BYTES = 1 << 21
#: Ids decoded at once, or those of one row if it has more.
DECODED_IDS = 1 << 18
#: Words of more characters are encoded one by one with a queue of pairs: one join a round would take too many rounds.
LONG_WORD = 64

_SPACE = "▁"  # stands for a space in pieces
_NONE = np.iinfo(np.int64).max


class PieceModel:
    """The pieces of a byte-pair SentencePiece model with byte fallback, as arrays.

    Only models that leave texts as they are (no character mapping, no removal of white space) and add
    a space in front are supported; others are refused.
    """

    def __init__(self, path: str) -> None:
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        norm, trainer = model.normalizer_spec, model.trainer_spec
        plain = not norm.precompiled_charsmap and norm.add_dummy_prefix and norm.escape_whitespaces and not norm.remove_extra_whitespaces
        if not plain or trainer.model_type != trainer.BPE or not trainer.byte_fallback or trainer.treat_whitespace_as_suffix or any(p.type == kinds.USER_DEFINED for p in model.pieces):
            raise ValueError(f"{path}: not a plain byte-pair model with byte fallback")
        pieces = {p.piece: i for i, p in enumerate(model.pieces) if p.type in (kinds.NORMAL, kinds.UNUSED)}
        self.end_id = trainer.eos_id

        # symbols are numbered like pieces; characters that are no piece of their own come behind these
        chars = sorted({c for p in pieces for c in p})
        symbols = pieces | {c: len(model.pieces) + i for i, c in enumerate(c for c in chars if c not in pieces)}
        self.n_pieces = len(model.pieces)
        self.char_codes = np.array([ord(" " if c == _SPACE else c) for c in chars], np.int64)
        order = np.argsort(self.char_codes)
        self.char_codes, self.char_symbols = self.char_codes[order], np.array([symbols[c] for c in chars], np.int64)[order]
        self.width = len(model.pieces) + len(chars) + 1  # pairs (a, b) are the numbers a * width + b
        self.unknown = self.width - 1

        self.beside = np.unique([symbols[a] * self.width + symbols[b] for p in pieces for a, b in zip(p, p[1:], strict=False)])
        scores = np.array([p.score for p in model.pieces])
        ranks = np.unique(-scores, return_inverse=True)[1]  # 0 is the best; equal scores share a rank
        pairs = sorted((symbols[p[:i]] * self.width + symbols[p[i:]], ranks[n], n) for p, n in pieces.items() for i in range(1, len(p)) if p[:i] in symbols and p[i:] in symbols)
        self.pairs, self.pair_ranks, self.pair_symbols = np.array(pairs, np.int64).reshape(-1, 3).T.copy()

        # bytes that may follow each other without a cut: inside a piece, or inside a character
        self.uncut = np.zeros((256, 256), bool)
        self.uncut[:, 0x80:0xC0] = True
        for p in pieces:
            raw = p.replace(_SPACE, " ").encode()
            self.uncut[list(raw[:-1]), list(raw[1:])] = True

        self.byte_ids = np.zeros(256, np.int64)
        texts = []
        for i, p in enumerate(model.pieces):
            if p.type == kinds.BYTE:
                self.byte_ids[int(p.piece[3:-1], 16)] = i
                texts.append(bytes([int(p.piece[3:-1], 16)]))
            else:
                texts.append(b"" if p.type == kinds.CONTROL else (trainer.unk_surface if p.type == kinds.UNKNOWN else p.piece.replace(_SPACE, " ")).encode())
        self.unknown_id = trainer.unk_id
        self.text_lengths = np.array([len(t) for t in texts], np.int64)
        self.text_starts = np.cumsum(self.text_lengths) - self.text_lengths
        self.texts = np.frombuffer(b"".join(texts), np.uint8)
        self.leading_space = np.array([p.piece.startswith(_SPACE) for p in model.pieces])


def find_pairs(model: PieceModel, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank of each pair of symbols and the symbol that it makes; the rank of no pair is ``_NONE``."""
    pair = left * model.width + right
    at = np.minimum(np.searchsorted(model.pairs, pair), len(model.pairs) - 1)
    known = model.pairs[at] == pair
    return np.where(known, model.pair_ranks[at], _NONE), model.pair_symbols[at]


def join_long_word(model: PieceModel, symbols: np.ndarray) -> np.ndarray:
    """The joined symbols of one word, by a queue of its pairs."""
    ranks, made = find_pairs(model, symbols[:-1], symbols[1:])
    symbol, n = symbols.tolist(), len(symbols)
    before, after = list(range(-1, n - 1)), [*range(1, n), -1]
    queue = [(rank, i, symbol[i], symbol[i + 1], new) for i, (rank, new) in enumerate(zip(ranks.tolist(), made.tolist(), strict=True)) if rank != _NONE]
    heapq.heapify(queue)
    known: dict[tuple[int, int], tuple[int, int]] = {}

    def offer(i: int, j: int) -> None:
        pair = symbol[i], symbol[j]
        if pair not in known:
            rank, new = find_pairs(model, np.array(pair[:1]), np.array(pair[1:]))
            known[pair] = int(rank[0]), int(new[0])
        if known[pair][0] != _NONE:
            heapq.heappush(queue, (known[pair][0], i, *pair, known[pair][1]))

    while queue:
        _, i, left, right, new = heapq.heappop(queue)
        j = after[i]
        if symbol[i] != left or j < 0 or symbol[j] != right:
            continue  # one of the two has been joined meanwhile
        symbol[i], symbol[j], after[i] = new, -1, after[j]
        if after[i] >= 0:
            before[after[i]] = i
            offer(i, after[i])
        if before[i] >= 0:
            offer(before[i], i)
    return np.array([s for s in symbol if s >= 0], np.int64)


def join_symbols(model: PieceModel, symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the symbols of many words, which begin where ``starts`` is true.

    Returns the symbols left, and for each the index of its first symbol in the input.
    """
    lengths = np.diff(np.append(np.flatnonzero(starts), len(symbols)))
    long = np.repeat(lengths > LONG_WORD, lengths)
    done_symbols, done_at = [], []
    for first, length in zip(np.flatnonzero(starts)[lengths > LONG_WORD].tolist(), lengths[lengths > LONG_WORD].tolist(), strict=True):
        joined = join_long_word(model, symbols[first : first + length])
        done_symbols.append(joined)
        done_at.append(first + np.arange(len(joined)))  # keeps the order within the word
    at = np.flatnonzero(~long)
    symbols, starts = symbols[at], starts[at]
    rank, made = find_pairs(model, symbols, np.append(symbols[1:], model.unknown))
    rank[np.flatnonzero(starts)[1:] - 1] = _NONE  # the last symbol of a word has no partner
    rank[-1:] = _NONE
    while len(symbols):
        first = np.flatnonzero(starts)
        lengths = np.diff(np.append(first, len(symbols)))
        best = np.minimum.reduceat(rank, first)
        # words without a pair are finished and leave the arrays
        open_words = best != _NONE
        keep = np.repeat(open_words, lengths)
        done_symbols.append(symbols[~keep])
        done_at.append(at[~keep])
        at, symbols, starts, rank, made = (x[keep] for x in (at, symbols, starts, rank, made))
        if not len(symbols):
            break
        hits = np.flatnonzero(rank == np.repeat(best[open_words], lengths[open_words]))
        word = np.cumsum(starts)[hits]
        hits = hits[np.append(True, word[1:] != word[:-1])]  # the leftmost one of each word
        symbols[hits] = made[hits]
        gone = hits + 1
        last = np.append(starts, True)[gone + 1]
        symbols_after = np.append(symbols, model.unknown)[gone + 1]
        rank[hits], made[hits] = find_pairs(model, symbols[hits], symbols_after)
        rank[hits[last]] = _NONE
        inner = hits[~starts[hits]]
        rank[inner - 1], made[inner - 1] = find_pairs(model, symbols[inner - 1], symbols[inner])
        left = np.ones(len(symbols), bool)
        left[gone] = False
        at, symbols, starts, rank, made = (x[left] for x in (at, symbols, starts, rank, made))
    if not done_at:
        return symbols, at
    at, symbols = np.concatenate(done_at), np.concatenate(done_symbols)
    order = np.argsort(at, kind="stable")
    return symbols[order], at[order]


def encode_words(model: PieceModel, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of every word, and n + 1 offsets into them; words hold spaces as spaces."""
    raw, offsets = text_bytes(words)
    codes = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
    firsts = np.flatnonzero((raw & 0xC0) != 0x80)  # of each character
    at = np.minimum(np.searchsorted(model.char_codes, codes), len(model.char_codes) - 1)
    symbols = np.where(model.char_codes[at] == codes, model.char_symbols[at], model.unknown)
    starts = np.ones(len(symbols), bool)
    beside = symbols[:-1] * model.width + symbols[1:]
    near = np.minimum(np.searchsorted(model.beside, beside), len(model.beside) - 1)
    starts[1:] = model.beside[near] != beside
    word_starts = np.searchsorted(firsts, offsets[:-1])
    starts[word_starts] = True
    joined, chars = join_symbols(model, symbols, starts)

    # characters that are no piece are written as their bytes
    spelled = joined >= model.n_pieces
    ends = np.append(firsts[1:], len(raw))
    lengths = np.where(spelled, ends[chars] - firsts[chars], 1)
    tokens = np.repeat(joined, lengths)
    token_offsets = np.concatenate([[0], np.cumsum(lengths)])
    within = np.arange(len(tokens)) - np.repeat(token_offsets[:-1], lengths)
    as_bytes = np.repeat(spelled, lengths)
    tokens[as_bytes] = model.byte_ids[raw[(np.repeat(firsts[chars], lengths) + within)[as_bytes]]]
    return tokens, token_offsets[np.append(np.searchsorted(chars, word_starts), len(joined))]


def valid_text(column: pa.Array) -> pa.Array:
    """The column as large strings without nulls; bytes that are not UTF-8 become U+FFFD."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    try:
        return column.cast(pa.large_string())
    except pa.ArrowInvalid:
        return pa.array([v.decode(errors="replace") for v in column.to_pylist()], pa.large_string())


def encode_texts(model: PieceModel, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of every text without an end id, and n + 1 offsets into them."""
    texts = pc.replace_substring(valid_text(texts), _SPACE, " ")
    empty = pc.equal(pc.binary_length(texts), 0)
    texts = pc.if_else(empty, texts, pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
    data, offsets = text_bytes(texts)
    tokens, total = [np.zeros(0, np.int32)], 0
    row_tokens = np.zeros(len(offsets), np.int64)
    begin, size = 0, BLOCK_BYTES
    while begin < len(data):
        block = data[begin : begin + size]
        cut = np.ones(len(block), bool)
        cut[1:] = ~model.uncut[block[:-1], block[1:]]
        rows = slice(np.searchsorted(offsets, begin), np.searchsorted(offsets, begin + len(block)))
        cut[offsets[rows] - begin] = True
        cuts = np.flatnonzero(cut)
        if begin + len(block) < len(data):
            if len(cuts) == 1:  # a word longer than the block
                size *= 2
                continue
            end = cuts[-1]  # the last word may go on in the next block
            cuts = cuts[:-1]
        else:
            end = len(block)
        words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(np.append(cuts, end)), pa.py_buffer(block)])
        coded = words.dictionary_encode()
        ids, id_offsets = encode_words(model, coded.dictionary)
        which = coded.indices.to_numpy()
        lengths = np.diff(id_offsets)[which]
        ends = np.cumsum(lengths)
        tokens.append(ids[np.repeat(id_offsets[which] - ends + lengths, lengths) + np.arange(ends[-1])].astype(np.int32))
        rows = slice(rows.start, np.searchsorted(offsets, begin + end))
        row_tokens[rows] = total + np.append(0, ends)[np.searchsorted(cuts, offsets[rows] - begin)]
        total += int(ends[-1])
        begin, size = begin + int(end), BLOCK_BYTES
    row_tokens[np.searchsorted(offsets, len(data)) :] = total
    return np.concatenate(tokens), row_tokens


def _one_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�", error.start + 1


def decode_ids(model: PieceModel, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The text of every row of piece ids.

    Control ids have no text, also where they stand between the bytes of a character; ids outside the
    vocabulary read like the unknown piece. Each byte that does not belong to a whole character becomes U+FFFD.
    """
    ids = np.where((ids >= 0) & (ids < model.n_pieces), ids, model.unknown_id)
    lengths, starts = model.text_lengths[ids], model.text_starts[ids]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    first = np.searchsorted(ends, ends[offsets[:-1]], side="right") - 1  # the first id of a row that has text
    first = first[ends[offsets[:-1]] < ends[offsets[1:]]]
    first = first[model.leading_space[ids[first]]]
    lengths[first] -= 1
    starts[first] += 1
    ends = np.concatenate([[0], np.cumsum(lengths)])
    data = model.texts[np.repeat(starts - ends[:-1], lengths) + np.arange(ends[-1])]
    out = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends[offsets]), pa.py_buffer(data)])
    try:
        return out.cast(pa.large_string())
    except pa.ArrowInvalid:
        codecs.register_error("one_byte", _one_byte)
        return pa.array([v.decode(errors="one_byte") for v in out.to_pylist()], pa.large_string())


def encode_documents(docs: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text", *, end: bool = True) -> DataFrame:
    """(doc_id, ids) for every row: the piece ids of the whole text, then the end id if ``end``.

    The model file is read where this function is called. Null and empty texts have no pieces. Rows
    that repeat an id are encoded one by one, and other columns are ignored whatever their names.
    """
    model = PieceModel(model_path)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_blocks(batch, "text"):
                ids, offsets = encode_texts(model, part.column("text"))
                if end:
                    ids, offsets = np.insert(ids, offsets[1:], model.end_id), offsets + np.arange(len(offsets))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids))], names=["doc_id", "ids"])

    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, model_path: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """(doc_id, ids, text) for every row: the text that its piece ids stand for; null ids give an empty text."""
    model = PieceModel(model_path)
    rows = encoded.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(ids).cast("array<int>"), F.array().cast("array<int>")).alias("ids"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = batch.column("ids").offsets.to_numpy()[:-1] // DECODED_IDS
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
            for part in (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a):
                lists = part.column("ids")
                offsets = lists.offsets.to_numpy().astype(np.int64)
                text = decode_ids(model, lists.flatten().fill_null(-1).to_numpy().astype(np.int64), offsets - offsets[0])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, text.cast(pa.string())], names=["doc_id", "ids", "text"])

    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids array<int>, text string")


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of pieces of every document, with digests of its ids and of the text decoded from them.

    ``model_path`` defaults to the 32k model in the folder that TOKENIZER_DIR names.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = decode_documents(encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), path), path)
    return rows.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
