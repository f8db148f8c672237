"""SentencePiece tokenization implemented as a cascade of weighted finite-state transducers.

A text's token ids are the output of the shortest path, in the tropical semiring, through

    text o normaliser o (lexicon | byte fallback)* o order

The normaliser is deterministic, so composing it with a text yields one string. The lexicon is a
trie that maps a piece's characters to its id, weighted by its negated score. Byte fallback maps an
out-of-vocabulary character to the ids of its bytes.

This is sufficient for unigram models. BPE merges greedily, which maximizing the total score would
not reproduce. However, a piece sequence is the BPE segmentation if and only if every adjacent pair
is the BPE segmentation of its own text. ``order`` uses the previous piece as its state and assigns
infinite weight to arcs that violate this. Its arcs, like the composition, are computed lazily.
"""

import math
import re
import struct
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import sentencepiece_model_pb2 as model_format

from lotledger.llm.arrays import (
    to_list_array,
    buffers_to_strings,
    strings_to_buffers,
    list_sizes,
    counts_to_offsets,
    counts_to_row_indices,
)
from lotledger.llm.tasks import StringMemoizer

# SentencePiece's whitespace marker. This module converts it to a plain space.
SPACE_MARKER = "▁"
# A unigram model scores an unknown character this much below its rarest piece.
UNKNOWN_PENALTY = 10.0

_MAX_CACHED_ORDER_ARCS = 2**18
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class Normaliser:
    """Applies the model's normalisation rules, followed by its whitespace handling.

    The rules are stored as a byte-level double-array trie and applied by longest match.
    """

    def __init__(self, spec):
        self.adds_prefix = spec.add_dummy_prefix
        self.squeezes = spec.remove_extra_whitespaces
        self.rewrite = None
        if charsmap := spec.precompiled_charsmap:
            (trie_size,) = struct.unpack_from("<I", charsmap)
            self.units = np.frombuffer(charsmap, "<u4", trie_size // 4, 4).tolist()
            self.outputs = charsmap[4 + trie_size :]
            self.rewrite = StringMemoizer(
                lambda words: pa.array(map(self._rewrite, words), pa.string())
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        texts = original_texts = texts.fill_null("")
        if self.rewrite:
            words = pc.split_pattern(texts, " ")
            texts = pc.binary_join(
                to_list_array(self.rewrite(words.flatten()), list_sizes(words)), " "
            )
        if self.squeezes:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
        if self.adds_prefix:
            prefix = pc.if_else(pc.equal(original_texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefix, texts, "")
        texts = pc.replace_substring(texts, SPACE_MARKER, " ")
        return pc.utf8_rtrim(texts, " ") if self.squeezes else texts

    def _rewrite(self, word: str) -> str:
        def get_child_base(node: int) -> int:
            return node ^ (self.units[node] >> 10 << (self.units[node] >> 6 & 8))

        raw, pos, chunks = word.encode(), 0, []
        while pos < len(raw):
            base = get_child_base(0)
            output = raw[pos : pos + 1]
            next_pos = pos + 1
            for end in range(pos, len(raw)):
                unit = self.units[base ^ raw[end]]
                if unit & 0x800000FF != raw[end]:
                    break
                base = get_child_base(base ^ raw[end])
                if unit & 0x100:
                    start = self.units[base] & 0x7FFFFFFF
                    output = self.outputs[start : self.outputs.index(0, start)]
                    next_pos = end + 1
            chunks.append(output)
            pos = next_pos
        return b"".join(chunks).decode()


class PieceTransducer:
    """Encodes and decodes text using the contents of a unigram or BPE ``.model`` file."""

    def __init__(self, model_bytes: bytes):
        model = parse_model(model_bytes)
        piece_types = model_format.ModelProto.SentencePiece
        trainer_spec = model.trainer_spec
        self.normalise = Normaliser(model.normalizer_spec)
        self.is_greedy = trainer_spec.model_type == trainer_spec.BPE
        self.scores = {}
        self.ids = {}
        self.byte_ids = {}
        surfaces = []
        for piece_id, entry in enumerate(model.pieces):
            text = entry.piece.replace(SPACE_MARKER, " ")
            surface = initial_surface = b""
            if entry.type == piece_types.NORMAL:
                self.scores[text], self.ids[text] = entry.score, piece_id
                surface = initial_surface = text.encode()
                if self.normalise.adds_prefix or self.normalise.squeezes:
                    initial_surface = surface.removeprefix(b" ")
            elif entry.type == piece_types.BYTE:
                surface = initial_surface = bytes.fromhex(text[3:5])
                self.byte_ids[surface[0]] = piece_id
            elif entry.type == piece_types.UNKNOWN:
                surface = initial_surface = trainer_spec.unk_surface.encode()
                self.unknown_id = piece_id
            surfaces.append((surface, initial_surface))
        # The surface forms of all ids, followed by the forms used at the start of a text.
        self.surfaces = pa.array(
            [text for forms in zip(*surfaces) for text in forms], pa.binary()
        )
        self.fallback_weight = UNKNOWN_PENALTY - min(self.scores.values())
        self._compile_lexicon()
        self.order = {}
        self.paths = StringMemoizer(
            lambda segments: pa.array(map(self._ids, segments), pa.list_(pa.int32()))
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Nulls are treated as empty."""
        data, offsets = strings_to_buffers(self.normalise(texts))
        # Every path goes through the boundaries that no piece spans, so split there and search
        # each distinct segment independently, only once.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.never_joined[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        paths = self.paths(buffers_to_strings(data, boundaries))
        token_offsets = paths.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        ids = paths.flatten().to_numpy()
        counts = np.diff(token_offsets)
        if not self.byte_ids:
            row_indices = counts_to_row_indices(counts)
            keep_mask = (ids != self.unknown_id) | (np.diff(ids, prepend=-1) != 0)
            keep_mask |= np.diff(row_indices, prepend=-1) != 0
            ids = ids[keep_mask]
            counts = np.bincount(row_indices[keep_mask], minlength=len(texts))
        return to_list_array(ids, counts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids using the inverse cascade. Nulls are treated as empty."""
        vocab_size = len(self.surfaces) // 2
        counts = list_sizes(id_lists)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self.unknown_id)
        lengths = pc.binary_length(self.surfaces).to_numpy()
        for start, stop in pairwise(counts_to_offsets(counts).tolist()):
            for pos in range(start, stop):
                full_length = lengths[ids[pos]]
                stripped_length = lengths[ids[pos] + vocab_size]
                ids[pos] += vocab_size
                if stripped_length or (full_length and not self.normalise.squeezes):
                    break
        # A control id decodes to nothing, but the bytes around it must not merge into a character.
        offsets = counts_to_offsets(counts)
        boundaries = np.union1d(offsets, np.flatnonzero(lengths[ids] == 0))
        segments = pc.binary_join(
            to_list_array(self.surfaces.take(ids), np.diff(boundaries)), b""
        )
        texts = pa.array(map(_decode_utf8, segments.to_pylist()), pa.string())
        return pc.binary_join(
            to_list_array(texts, np.diff(np.searchsorted(boundaries, offsets))), ""
        )

    def shortest_path(self, text: str) -> list[str]:
        """Return the input labels (pieces) on the shortest path for a normalised text.

        The composition is acyclic, so one left-to-right Viterbi pass is enough. Each position keeps
        one state: without ``order`` there are no others, and with it only one is reachable.
        """
        length = len(text)
        arcs = self.arcs
        final_weights = self.finals
        order = self.order
        costs = [0.0] + [math.inf] * length
        best_pieces = [""] * (length + 1)
        for start, first_char in enumerate(text):
            prefix_cost = costs[start]
            prev_piece = best_pieces[start]
            end = start + 1
            state = arcs[0].get(first_char, self.fallback_state)
            while state:
                if prefix_cost + final_weights[state] < costs[end]:
                    piece = text[start:end]
                    weight = order.get((prev_piece, piece)) if self.is_greedy else 0.0
                    if weight is None:
                        weight = self._order_weight(prev_piece, piece)
                    if (
                        total_cost := prefix_cost + final_weights[state] + weight
                    ) < costs[end]:
                        costs[end], best_pieces[end] = total_cost, piece
                state = arcs[state].get(text[end]) if end < length else None
                end += 1
        path = []
        while length:
            path.append(best_pieces[length])
            length -= len(best_pieces[length])
        return path[::-1]

    def _compile_lexicon(self) -> None:
        """Build the trie's arcs and final weights, with a fallback for unknown first characters."""
        self.fallback_state = 1
        self.arcs, self.finals = [{}, {}], [math.inf, self.fallback_weight]
        can_join = np.zeros((256, 256), bool)
        can_join[:, 0x80:0xC0] = True
        for piece, score in self.scores.items():
            state = 0
            for character in piece:
                if character not in self.arcs[state]:
                    self.arcs[state][character] = len(self.arcs)
                    self.arcs.append({})
                    self.finals.append(math.inf if state else self.fallback_weight)
                state = self.arcs[state][character]
            self.finals[state] = -score
            for byte_pair in pairwise(piece.encode()):
                can_join[byte_pair] = True
        self.never_joined = ~can_join.ravel()

    def _order_weight(self, prev_piece: str, piece: str) -> float:
        """Return 0 if BPE on the concatenated text yields exactly these pieces, else infinity."""
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            scores = [self.scores.get(a + b, -math.inf) for a, b in pairwise(symbols)]
            if (best_score := max(scores)) == -math.inf:
                break
            pos = scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(self.order) >= _MAX_CACHED_ORDER_ARCS:
            self.order.clear()
        weight = (
            0.0
            if symbols == ([prev_piece, piece] if prev_piece else [piece])
            else math.inf
        )
        self.order[prev_piece, piece] = weight
        return weight

    def _ids(self, text: str) -> list[int]:
        ids = []
        for piece in self.shortest_path(text):
            if piece in self.ids:
                ids.append(self.ids[piece])
            elif self.byte_ids:
                ids.extend(self.byte_ids[byte] for byte in piece.encode())
            else:
                ids.append(self.unknown_id)
        return ids


def parse_model(model_bytes: bytes):
    """Parse a SentencePiece model, raising ValueError for features the cascade doesn't support."""
    model = model_format.ModelProto.FromString(model_bytes)
    piece_types = model_format.ModelProto.SentencePiece
    trainer_spec = model.trainer_spec
    if trainer_spec.model_type not in (trainer_spec.UNIGRAM, trainer_spec.BPE):
        raise ValueError("Only unigram and BPE models are supported")
    if any(
        entry.type in (piece_types.USER_DEFINED, piece_types.UNUSED)
        for entry in model.pieces
    ):
        raise ValueError("Models with user-defined or unused pieces are not supported")
    if (
        trainer_spec.treat_whitespace_as_suffix
        or not model.normalizer_spec.escape_whitespaces
    ):
        raise ValueError(
            "Only models that mark a space at the start of a piece are supported"
        )
    if model.denormalizer_spec.precompiled_charsmap:
        raise ValueError("Models with denormalisation rules are not supported")
    return model


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, substituting one replacement character for each invalid byte."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub("�", raw.decode(errors="surrogateescape"))
