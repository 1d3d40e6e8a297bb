"""Batch tokenization for byte-level BPE vocabularies in the ``tokenizers`` JSON format.

Produces the same token ids as ``tokenizers`` at about a tenth of the cost: texts are split at boundaries that no token
can span, fragments are deduplicated before encoding, and ``tiktoken`` applies the merges.
"""

import json
import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from barmill.llm.arrays import to_binary_array, flat_bytes, to_list_array

# The byte-level BPE pre-tokenizer regex without its lookahead, which overflows the stack on long whitespace runs.
_PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"
# Emulates that lookahead by splitting before the last character of a whitespace run followed by non-whitespace.
_LAST_WHITESPACE_PATTERN = r"([\t-\r\x85\pZ])([\t-\r\x85\pZ][^\t-\r\x85\pZ])"
# No fragment can contain this marker, because any occurrence in the input is split after "cut".
_SPLIT_MARKER = "<|cut|>"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

Encoder = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def default_vocabulary_path() -> str:
    """Return the path of the 50,000-token vocabulary under ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> dict[bytes, int]:
    """Load the token-to-id mapping, excluding special tokens.

    The mapping is serialized with the tasks, so executors don't need the file.
    """
    with open(path, encoding="utf-8") as file:
        config = json.load(file)
    model = config["model"]
    pretok = config["pre_tokenizer"] or {}
    is_supported = (
        pretok.get("type") == "ByteLevel"
        and pretok.get("use_regex", True)
        and not pretok["add_prefix_space"]
    )
    if not is_supported or config["normalizer"]:
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if np.any(np.diff([model["vocab"][token] for token in merged_tokens]) <= 0):
        raise ValueError(f"The ids in {path} don't follow the order of its merges.")
    # The file encodes printable bytes as themselves and all other bytes as code points starting at 256.
    printable = [byte for byte in range(0x21, 0x100) if chr(byte).isprintable()]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(code): byte
        for code, byte in enumerate(sorted(set(range(256)) - set(printable)), 256)
    }
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in (*char_to_byte, *merged_tokens)
    }


def _fragment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of fragments that can be tokenized independently.

    Splits between an ASCII letter and a following ASCII non-letter, and before a space whose next byte cannot start a
    whitespace character.
    """
    lowercased, next_bytes = data | 0x20, data[1:]
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_word_start = (data[:-1] == 0x20) & (next_bytes > 0x20)
    for lead_byte in _UNICODE_SPACE_LEAD_BYTES:
        is_word_start &= next_bytes != lead_byte
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (next_bytes < 0x80)
    is_boundary[: len(is_word_start)] |= is_word_start
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def build_document_encoder(vocabulary: dict[bytes, int], eos_id: int) -> Encoder:
    """Build an encoder that maps non-null texts to flat token ids and offsets, appending ``eos_id`` to each text.

    Special-token strings in the input are encoded as ordinary text, so a document cannot inject a separator.
    """
    marker_id = max(vocabulary.values()) + 1
    bpe = tiktoken.Encoding(
        "corpus",
        pat_str=_PRE_TOKEN,
        mergeable_ranks=vocabulary,
        special_tokens={_SPLIT_MARKER: marker_id},
    )

    def encode(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flat_bytes(texts)
        fragment_offsets = _fragment_offsets(data, text_offsets)
        fragments = to_binary_array(data, fragment_offsets).dictionary_encode()
        distinct = pc.replace_substring_regex(
            fragments.dictionary.view(pa.string()),
            _LAST_WHITESPACE_PATTERN,
            rf"\1{_SPLIT_MARKER}\2",
        )
        joined_text = pc.binary_join(
            to_list_array(distinct, np.array([0, len(distinct)])), _SPLIT_MARKER
        )[0].as_py()
        ids = bpe.encode_to_numpy(
            _SPLIT_MARKER + joined_text + _SPLIT_MARKER, allowed_special="all"
        )
        marker_positions = np.flatnonzero(ids == marker_id)
        boundaries = np.cumsum(
            np.append(0, pc.count_substring(distinct, _SPLIT_MARKER).to_numpy() + 1)
        )
        tokens = to_list_array(
            ids[ids != marker_id], marker_positions[boundaries] - boundaries
        ).take(fragments.indices)
        offsets = tokens.offsets.to_numpy()[
            np.searchsorted(fragment_offsets, text_offsets)
        ]
        return np.insert(
            tokens.values.to_numpy(), offsets[1:], eos_id
        ), offsets + np.arange(len(offsets))

    return encode
