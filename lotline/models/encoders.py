"""Text embedding encoders. They are passed around as specifications and loaded only on the executors."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotline.functions.text import WHITE_SPACE

# Maps n non-null texts to a matrix of n rows.
EncodeFn = Callable[[Sequence[str]], np.ndarray]

_WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class VectorSpace:
    """The name and embedding dimension of an encoder. Vectors are comparable only within the same space."""

    name: str
    size: int


@dataclass(frozen=True)
class Encoder:
    """Specification for loading and running an embedding model.

    Set ``tasks`` for a slow model to repartition the texts evenly first, including the chunks of a single long file.
    """

    space: VectorSpace
    load: Callable[[], EncodeFn]
    batch_size: int = 64
    tasks: int | None = None
    identity: uuid.UUID = field(
        default_factory=uuid.uuid4, init=False, compare=False, repr=False
    )


def token_count_encoder(size: int = 64) -> Encoder:
    """Create a stub encoder that counts lowercased words in hash buckets. It needs no model and ignores semantics."""
    non_ascii_spaces = "".join(space for space in WHITE_SPACE if not space.isascii())

    def hash_to_bucket(word: str) -> int:
        """Return the word's bucket. Empty tokens at either end of a text go to an extra bucket that is dropped."""
        return (
            int(hashlib.md5(word.lower().encode()).hexdigest()[:8], 16) % size
            if word
            else size
        )

    def encode(texts: Sequence[str]) -> np.ndarray:
        normalized = pc.replace_substring_regex(
            pa.array(texts, pa.large_string()), f"[{non_ascii_spaces}]", " "
        )
        words = pc.ascii_split_whitespace(normalized)
        vocabulary = words.flatten().dictionary_encode()
        buckets = np.fromiter(
            map(hash_to_bucket, vocabulary.dictionary.to_pylist()), np.intp
        )[vocabulary.indices.to_numpy()]
        flat_indices = words.value_parent_indices().to_numpy() * (size + 1) + buckets
        return np.bincount(flat_indices, minlength=len(texts) * (size + 1)).reshape(
            -1, size + 1
        )[:, :size]

    return Encoder(VectorSpace("token-counts", size), lambda: encode, batch_size=10_000)


def sentence_encoder(model: str, size: int, prefix: str = "") -> Encoder:
    """Create an encoder from a pretrained model name or directory. Requires ``sentence-transformers`` on the executors.

    ``prefix`` is prepended to every text, for models that use it to distinguish passages from queries.
    """

    def load() -> EncodeFn:
        from sentence_transformers import SentenceTransformer

        transformer = SentenceTransformer(model)
        return lambda texts: transformer.encode(
            [prefix + text for text in texts], show_progress_bar=False
        )

    return Encoder(VectorSpace(model, size), load)


def onnx_encoder(name: str, size: int, model_dir: str, prefix: str = "") -> Encoder:
    """A pretrained model exported as ``model.onnx`` and ``tokenizer.json``, in a folder that every executor has.

    A text's vector is the mean of its token vectors. A text that overflows the tokenizer's window is encoded window
    by window, so that all of it counts. Windows of similar length are padded and run through the network together.
    """

    def load() -> EncodeFn:
        import onnxruntime
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(f"{model_dir}/tokenizer.json")
        pad_id = (tokenizer.padding or {}).get("pad_id", 0)
        tokenizer.no_padding()
        tokenizer.enable_truncation((tokenizer.truncation or {}).get("max_length", 512))
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(f"{model_dir}/model.onnx", options)

        def sum_token_embeddings(windows: Sequence[Sequence[int]]) -> np.ndarray:
            lengths = np.array([len(window) for window in windows])
            mask = np.arange(lengths.max()) < lengths[:, None]
            ids = np.full(mask.shape, pad_id, np.int64)
            ids[mask] = np.concatenate(windows)
            inputs = {
                "input_ids": ids,
                "attention_mask": mask.astype(np.int64),
                "token_type_ids": np.zeros_like(ids),
            }
            token_embeddings = session.run(
                None, {node.name: inputs[node.name] for node in session.get_inputs()}
            )[0]
            return token_embeddings.sum(axis=1, where=mask[:, :, None])

        def encode(texts: Sequence[str]) -> np.ndarray:
            encoded = enumerate(
                tokenizer.encode_batch([prefix + text for text in texts])
            )
            windows = [
                (row, part.ids)
                for row, first in encoded
                for part in (first, *first.overflowing)
                if part.ids
            ]
            windows.sort(key=lambda window: len(window[1]))
            sums = np.zeros((len(texts), size), np.float32)
            counts = np.zeros(len(texts), np.float32)
            for start in range(0, len(windows), _WINDOWS_PER_BATCH):
                rows, ids = map(list, zip(*windows[start : start + _WINDOWS_PER_BATCH]))
                np.add.at(sums, rows, sum_token_embeddings(ids))
                np.add.at(counts, rows, [len(window) for window in ids])
            return sums / counts.clip(1)[:, None]

        return encode

    return Encoder(VectorSpace(name, size), load)
