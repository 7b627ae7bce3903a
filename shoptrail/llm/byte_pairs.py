"""Encode texts to token IDs using a ``tokenizers`` file, tokenizing each distinct word once per batch.

Latin-script words are encoded with ``tiktoken``, which is several times faster, but only if the vocabulary
guarantees identical output from both libraries. Everything else falls back to the original tokenizer.
"""

import json
import os
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer, models, pre_tokenizers

from shoptrail.llm.ragged import lengths_to_bounds, to_list_array, unpack_ragged
from shoptrail.llm.words import SPACE, encode_by_word, in_range

ID_TYPE = np.dtype("<u4")

# The byte-level pre-tokenizer's split pattern, and the bytes that map to themselves in its vocabulary.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Byte pattern: a space, a short run of characters below U+0280, then a visible one. Matches are safe to concatenate.
_LATIN_WORD = r"^ [\x00-\xc9]{0,60}([!-~]|[\xc3-\xc9][\x80-\xbf])$"
_WORDS_PER_BATCH = 4096

# A rank-based BPE encoder and the byte length of each token, indexed by ID.
RankEncoder = tuple[tiktoken.Encoding, np.ndarray]


def _splits_before_spaces(tokenizer: Tokenizer) -> bool:
    """Check whether splitting text between a visible character and a space leaves its token IDs unchanged."""
    splitter = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    can_split = (
        isinstance(splitter, pre_tokenizers.ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    return (
        can_split
        and tokenizer.normalizer is None
        and not any(" " in token.content or token.rstrip for token in added_tokens)
    )


def _build_rank_encoder(tokenizer: Tokenizer) -> RankEncoder | None:
    """Build an equivalent ``tiktoken`` encoder, or return None if equivalence isn't guaranteed.

    Rank-based BPE matches merge-list BPE when IDs follow merge order and each token's bytes encode to that token.
    """
    if not (
        _splits_before_spaces(tokenizer)
        and isinstance(model := tokenizer.model, models.BPE)
    ):
        return None
    remapped_bytes = enumerate(
        (byte for byte in range(256) if byte not in _PRINTABLE), 0x100
    )
    byte_decoder = {byte: byte for byte in _PRINTABLE} | dict(remapped_bytes)
    tokens = [
        *map(chr, byte_decoder),
        *map("".join, json.loads(tokenizer.to_str())["model"]["merges"]),
    ]
    encoded = [[piece.id for piece in model.tokenize(token)] for token in tokens]
    if any(len(ids) != 1 for ids in encoded) or any(
        prev >= curr for prev, curr in pairwise(encoded[256:])
    ):
        return None
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): ids[0]
        for token, ids in zip(tokens, encoded)
    }
    token_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_lengths[list(ranks.values())] = list(map(len, ranks))
    return (
        tiktoken.Encoding(
            "by_rank", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        ),
        token_lengths,
    )


def load_encoders(path: str) -> tuple[Tokenizer, RankEncoder | None]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, _build_rank_encoder(tokenizer)


def _encode_with_tokenizer(tokenizer: Tokenizer, words: pa.Array) -> pa.ListArray:
    # Disable tokenizer parallelism by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    id_batches, lengths = [np.empty(0, ID_TYPE)], []
    for start in range(0, len(words), _WORDS_PER_BATCH):
        batch = [
            word.decode(errors="replace")
            for word in words[start : start + _WORDS_PER_BATCH].to_numpy(False)
        ]
        ids = [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False)
        ]
        lengths.extend(map(len, ids))
        id_batches.append(np.fromiter(chain.from_iterable(ids), ID_TYPE))
    return to_list_array(
        np.concatenate(id_batches), lengths_to_bounds(np.array(lengths, np.int64))
    )


def _encode_with_tiktoken(encoder: RankEncoder, words: pa.Array) -> pa.ListArray:
    (encoding, token_lengths), (data, bounds) = encoder, unpack_ragged(words, np.uint8)
    ids = encoding.encode_to_numpy(data.tobytes().decode())
    return to_list_array(
        ids, np.searchsorted(lengths_to_bounds(token_lengths[ids]), bounds)
    )


def encode_texts(
    tokenizer: Tokenizer, rank_encoder: RankEncoder | None, texts: pa.Array
) -> pa.ListArray:
    """Return the token IDs of each text without adding special tokens. Texts must be valid UTF-8."""

    def encode_words(words: pa.Array) -> pa.ListArray:
        if rank_encoder is None:
            return _encode_with_tokenizer(tokenizer, words)
        use_fast_path = pc.match_substring_regex(words, _LATIN_WORD).to_numpy(False)
        for added_token in tokenizer.get_added_tokens_decoder().values():
            use_fast_path &= ~pc.match_substring(words, added_token.content).to_numpy(
                False
            )
        fast_idx = np.flatnonzero(use_fast_path)
        slow_idx = np.flatnonzero(~use_fast_path)
        ids = pa.concat_arrays(
            [
                _encode_with_tiktoken(rank_encoder, words.take(fast_idx)),
                _encode_with_tokenizer(tokenizer, words.take(slow_idx)),
            ]
        )
        return ids.take(np.argsort(np.concatenate([fast_idx, slow_idx]), kind="stable"))

    data, bounds = unpack_ragged(texts, np.uint8)
    # Mark positions that follow printable ASCII or a two-byte character above the Latin-1 whitespace code points.
    after_visible = np.roll(in_range(data, "!", "~"), 1) | np.roll(
        in_range(data, "\xc3", "\xdf"), 2
    )
    split_mask = (data == SPACE) & after_visible & _splits_before_spaces(tokenizer)
    return encode_by_word(data, bounds, split_mask, encode_words)
