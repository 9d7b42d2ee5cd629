"""A small bidirectional gated recurrent network with attention pooling, in numpy.

It reads windows of words. A word enters as its own hashed vector beside the
mean vector of its character grams (five bytes each, ending with the word), so
misspelt or inflected forms resemble the words they come from. ``forward`` returns one logit per window and
``backward`` the gradients of all parameters.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

HASH_BITS = 20
WORD_ROWS, GRAM_ROWS = 2048, 4096
WORD_SIZE = GRAM_SIZE = HIDDEN = 8

Parameters = dict[str, np.ndarray]


@dataclass
class Lookup:
    """Which hashes of words and grams have vectors of their own; others share row 0."""

    words: np.ndarray
    grams: np.ndarray


@dataclass
class Words:
    """Words as numbers: each one's vector row, and those of its character grams."""

    ids: np.ndarray
    grams: np.ndarray
    starts: np.ndarray


def encode_words(text: bytes, lookup: Lookup | None = None) -> tuple[Words, np.ndarray]:
    """Number the words of ``text`` (words in lower case, parted by spaces).

    Without a lookup the numbers are the hashes themselves. Also returns the
    byte at which each word starts.
    """
    raw = np.frombuffer(b" " + text + b"    ", np.uint8)
    inside = raw[1:-4] != 32
    first = np.flatnonzero(inside & (raw[:-5] == 32))
    third = np.where(raw[2:-3] == 32, 32, raw[3:-2])[inside]
    fourth = np.where(third == 32, 32, raw[4:-1][inside])
    code = np.zeros(len(third), np.uint32)
    for byte in (raw[:-5][inside], raw[1:-4][inside], raw[2:-3][inside], third, fourth):
        code = code * np.uint32(0x01000193) + byte
    code = (code * np.uint32(0x9E3779B1)) ^ np.uint32(0x5BD1E995)
    code ^= code >> np.uint32(15)
    code *= np.uint32(0x85EBCA6B)
    starts = (np.cumsum(inside) - 1)[first] if len(first) else np.zeros(0, np.int64)
    whole = np.add.reduceat(code, starts, dtype=np.uint32) if len(first) else code
    ids = (whole * np.uint32(0xC2B2AE35)) >> np.uint32(32 - HASH_BITS)
    grams = code >> np.uint32(32 - HASH_BITS)
    if lookup is not None:
        ids, grams = lookup.words[ids], lookup.grams[grams]
    return Words(ids, grams, starts), first


def initial_parameters(rng: np.random.Generator) -> Parameters:
    inputs, both = WORD_SIZE + GRAM_SIZE, 2 * HIDDEN
    draw = lambda scale, *shape: (scale * rng.standard_normal(shape)).astype(np.float32)
    p = {"word": draw(0.05, WORD_ROWS, WORD_SIZE), "gram": draw(0.05, GRAM_ROWS, GRAM_SIZE)}
    for side in ("left", "right"):
        p[f"{side}_in"] = draw(inputs**-0.5, inputs, 3 * HIDDEN)
        p[f"{side}_bias"] = np.zeros(3 * HIDDEN, np.float32)
        p[f"{side}_state"] = draw(HIDDEN**-0.5, HIDDEN, 3 * HIDDEN)
    p["attend"] = draw(both**-0.5, both, HIDDEN)
    p["attend_to"] = draw(1.0, HIDDEN)
    p["out"] = draw(both**-0.5, both)
    p["out_bias"] = np.zeros(1, np.float32)
    return p


def word_vectors(p: Parameters, words: Words) -> np.ndarray:
    """One input row per word, and a last row of zeros for padding."""
    out = np.zeros((len(words.ids) + 1, WORD_SIZE + GRAM_SIZE), np.float32)
    if len(words.ids):
        sizes = np.diff(np.append(words.starts, len(words.grams)))
        out[:-1, :WORD_SIZE] = p["word"][words.ids]
        out[:-1, WORD_SIZE:] = np.add.reduceat(p["gram"][words.grams], words.starts) / sizes[:, None]
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _run(p: Parameters, side: str, inputs: np.ndarray, mask: np.ndarray, keep: list | None) -> np.ndarray:
    """States of one direction for inputs of shape (steps, windows, 3 * HIDDEN)."""
    steps, n, _ = inputs.shape
    states = np.zeros((steps, n, HIDDEN), np.float32)
    state = np.zeros((n, HIDDEN), np.float32)
    for t in range(steps) if side == "left" else range(steps - 1, -1, -1):
        recurrent = state @ p[f"{side}_state"]
        gates = _sigmoid(inputs[t, :, : 2 * HIDDEN] + recurrent[:, : 2 * HIDDEN])
        stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(inputs[t, :, 2 * HIDDEN :] + reset * recurrent[:, 2 * HIDDEN :])
        if keep is not None:
            keep.append((t, state, gates, new, recurrent[:, 2 * HIDDEN :]))
        state = state + mask[t] * (1 - stay) * (new - state)
        states[t] = state
    return states


def forward(p: Parameters, vectors: np.ndarray, windows: np.ndarray, keep: dict | None = None) -> np.ndarray:
    """Logit per window; ``windows`` (steps, n) holds rows of ``vectors``, -1 for padding."""
    mask = (windows >= 0)[:, :, None].astype(np.float32)
    states, kept = [], {}
    for side in ("left", "right"):
        projected = vectors @ p[f"{side}_in"] + p[f"{side}_bias"]
        kept[side] = [] if keep is not None else None
        states.append(_run(p, side, projected[windows], mask, kept[side]))
    both = np.concatenate(states, axis=2)
    hidden = np.tanh(both @ p["attend"])
    weight = np.exp(hidden @ p["attend_to"]) * mask[:, :, 0]
    weight /= weight.sum(axis=0) + 1e-9
    pooled = np.einsum("tn,tnh->nh", weight, both)
    if keep is not None:
        keep.update(kept, mask=mask, both=both, hidden=hidden, weight=weight, pooled=pooled)
    return pooled @ p["out"] + p["out_bias"][0]


def _unroll(p: Parameters, side: str, kept: list, mask: np.ndarray, towards: np.ndarray, grads: Parameters) -> np.ndarray:
    """Gradients of one direction, back through its steps; returns those of its inputs."""
    inputs = np.zeros((*towards.shape[:2], 3 * HIDDEN), np.float32)
    later = np.zeros(towards.shape[1:], np.float32)
    for t, before, gates, new, recurrent in reversed(kept):
        total = later + towards[t]
        stay, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        moved = mask[t] * total
        d_new = moved * (1 - stay) * (1 - new * new)
        d_stay = -moved * (new - before) * stay * (1 - stay)
        d_reset = d_new * recurrent * reset * (1 - reset)
        inputs[t] = np.concatenate([d_stay, d_reset, d_new], axis=1)
        through = np.concatenate([d_stay, d_reset, d_new * reset], axis=1)
        grads[f"{side}_state"] += before.T @ through
        later = total - moved * (1 - stay) + through @ p[f"{side}_state"].T
    return inputs


def backward(p: Parameters, words: Words, vectors: np.ndarray, windows: np.ndarray, keep: dict, slope: np.ndarray) -> Parameters:
    """Gradients of all parameters, given the loss's slope by each window's logit."""
    grads = {name: np.zeros_like(value) for name, value in p.items()}
    weight, both, hidden = keep["weight"], keep["both"], keep["hidden"]
    grads["out"] = keep["pooled"].T @ slope
    grads["out_bias"][0] = slope.sum()
    d_pooled = slope[:, None] * p["out"]
    d_weight = np.einsum("nh,tnh->tn", d_pooled, both)
    d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
    grads["attend_to"] = np.einsum("tn,tnh->h", d_score, hidden)
    d_hidden = d_score[:, :, None] * p["attend_to"] * (1 - hidden * hidden)
    grads["attend"] = np.einsum("tni,tnh->ih", both, d_hidden)
    d_both = weight[:, :, None] * d_pooled + d_hidden @ p["attend"].T
    d_vectors = np.zeros_like(vectors)
    for side, part in (("left", d_both[:, :, :HIDDEN]), ("right", d_both[:, :, HIDDEN:])):
        d_in = _unroll(p, side, keep[side], keep["mask"], part, grads)
        flat = np.zeros((len(vectors), 3 * HIDDEN), np.float32)
        np.add.at(flat, windows.ravel(), d_in.reshape(-1, 3 * HIDDEN) * keep["mask"].reshape(-1, 1))
        grads[f"{side}_in"] = vectors.T @ flat
        grads[f"{side}_bias"] = flat.sum(axis=0)
        d_vectors += flat @ p[f"{side}_in"].T
    sizes = np.diff(np.append(words.starts, len(words.grams)))
    np.add.at(grads["word"], words.ids, d_vectors[:-1, :WORD_SIZE])
    np.add.at(grads["gram"], words.grams, np.repeat(d_vectors[:-1, WORD_SIZE:] / sizes[:, None], sizes, axis=0))
    return grads


class Adam:
    """Adaptive gradient steps with bias correction."""

    def __init__(self, p: Parameters, rate: float) -> None:
        self.p, self.rate, self.steps = p, rate, 0
        self.mean = {k: np.zeros_like(v) for k, v in p.items()}
        self.square = {k: np.zeros_like(v) for k, v in p.items()}

    def step(self, grads: Parameters) -> None:
        self.steps += 1
        scale = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for name, g in grads.items():
            self.mean[name] += 0.1 * (g - self.mean[name])
            self.square[name] += 0.001 * (g * g - self.square[name])
            self.p[name] -= scale * self.mean[name] / (np.sqrt(self.square[name]) + 1e-8)
