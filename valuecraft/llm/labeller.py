"""A recurrent network that labels every block of a page as main text or not.

Each block enters as the sum of vectors for the words of its element path, the mean
of vectors for its own words, and its length and share of links. One LSTM reads the
page's blocks forwards, another backwards, and a logistic unit combines the two, so
each label rests on the whole page. Plain numpy trains and runs it.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np

from valuecraft.llm.html_blocks import Block, Path

PATH_BUCKETS, WORD_BUCKETS, MEASURES = 512, 1024, 4
INPUTS = PATH_BUCKETS + WORD_BUCKETS + MEASURES
WIDTH, HIDDEN = 24, 16
PAGES_AT_ONCE = 256
MAX_CACHED = 300_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _path_buckets(path: Path) -> list[int]:
    words = path.words | {f"> {path.inner}".strip()}
    return [zlib.crc32(w.encode()) % PATH_BUCKETS for w in sorted(words)]


def _word_bucket(word: str) -> int:
    return PATH_BUCKETS + zlib.crc32(word.lower().encode("utf-8", "surrogatepass")) % WORD_BUCKETS


def _measures(b: Block) -> tuple[float, ...]:
    size = len(b.text)
    return np.log1p(size) / 8, b.linked / size, float(size > 80), float(b.text[-1] in ".!?")


def _run(x: np.ndarray, w: dict, side: str) -> tuple[np.ndarray, list]:
    """An LSTM over x (steps, pages, WIDTH). Returns its outputs and what learning needs."""
    h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
    outputs, kept = [], []
    for step in x @ w[side + "in"] + w[side + "bias"]:
        gates = step + h @ w[side + "again"]
        i, f, o = np.split(_sigmoid(gates[:, :3 * HIDDEN]), 3, axis=1)
        g = np.tanh(gates[:, 3 * HIDDEN:])
        before, previous = c, h
        c = f * c + i * g
        t = np.tanh(c)
        h = o * t
        outputs.append(h)
        kept.append((i, f, o, g, t, before, previous))
    return np.stack(outputs), kept


def _learn(x: np.ndarray, d_out: np.ndarray, kept: list, w: dict, side: str, grad: dict) -> np.ndarray:
    """Adds the LSTM's gradients to ``grad`` and returns that of its input."""
    d_h = d_c = np.zeros_like(d_out[0])
    d_gates = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    for s in range(len(x) - 1, -1, -1):
        i, f, o, g, t, before, previous = kept[s]
        d_h = d_h + d_out[s]
        d_c = d_c + d_h * o * (1 - t * t)
        d_gates[s] = np.concatenate((d_c * g * i * (1 - i), d_c * before * f * (1 - f),
                                     d_h * t * o * (1 - o), d_c * i * (1 - g * g)), axis=1)
        grad[side + "again"] += previous.T @ d_gates[s]
        d_h, d_c = d_gates[s] @ w[side + "again"].T, d_c * f
    flat = d_gates.reshape(-1, 4 * HIDDEN)
    grad[side + "in"] += x.reshape(-1, WIDTH).T @ flat
    grad[side + "bias"] += flat.sum(axis=0)
    return d_gates @ w[side + "in"].T


def _lay_out(vectors: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pages side by side, padded at their ends; the places of their rows; and, for every
    place, the place of the same page read backwards."""
    sizes = np.array([len(v) for v in vectors])
    x = np.zeros((sizes.max(), len(vectors), WIDTH), np.float32)
    for p, v in enumerate(vectors):
        x[:len(v), p] = v
    steps = np.arange(len(x))[:, None]
    real = steps < sizes
    return x, real, np.where(real, sizes - 1 - steps, steps)


@dataclass
class BlockLabeller:
    weights: dict[str, np.ndarray]

    def __post_init__(self):
        self.paths: dict[Path, np.ndarray] = {}
        self.words: dict[str, int] = {}

    def _vectors(self, blocks: list[Block]) -> np.ndarray:
        table = self.weights["table"]
        out = np.empty((len(blocks), WIDTH), np.float32)
        for k, b in enumerate(blocks):
            if b.path not in self.paths:
                if len(self.paths) > MAX_CACHED // 10:
                    self.paths.clear()
                self.paths[b.path] = table[_path_buckets(b.path)].sum(axis=0)
            words = b.text.split()
            if len(self.words) > MAX_CACHED:
                self.words.clear()
            for w in set(words).difference(self.words):
                self.words[w] = _word_bucket(w)
            at = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
            out[k] = self.paths[b.path] + table[at].mean(axis=0)
        return out + np.array([_measures(b) for b in blocks], np.float32) @ table[-MEASURES:]

    def label(self, pages: list[list[Block]]) -> list[np.ndarray]:
        """For each page, which of its blocks are main text."""
        result = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            # alike in length, and fewer at once when they are long
            some = order[-max(1, min(PAGES_AT_ONCE, 200_000 // len(pages[order[-1]]))):]
            order = order[:-len(some)]
            x, real, back = _lay_out([self._vectors(pages[i]) for i in some])
            chance = self._forward(x, back)[0]
            for p, i in enumerate(some):
                result[i] = chance[:len(pages[i]), p] > 0.5
        return result

    def _forward(self, x: np.ndarray, back: np.ndarray) -> tuple:
        w = self.weights
        reverse = np.take_along_axis(x, back[:, :, None], axis=0)
        ahead, kept = _run(x, w, "ahead ")
        behind, kept_back = _run(reverse, w, "behind ")
        both = np.concatenate((ahead, np.take_along_axis(behind, back[:, :, None], axis=0), x), axis=2)
        return _sigmoid((both @ w["out"])[:, :, 0] + w["out bias"]), both, kept, kept_back, reverse


def _bag(blocks: list[Block]) -> np.ndarray:
    bag = np.zeros((len(blocks), INPUTS), np.float32)
    for row, b in zip(bag, blocks):
        np.add.at(row, _path_buckets(b.path), 1)
        words = b.text.split()
        np.add.at(row, [_word_bucket(w) for w in words], 1 / len(words))
        row[-MEASURES:] = _measures(b)
    return bag


def train_labeller(pages: list[tuple[list[Block], list[bool]]], rounds: int = 12,
                   rate: float = 0.01, batch: int = 32) -> BlockLabeller:
    """Fits the network to pages whose blocks are labelled, with Adam on mini-batches."""
    random = np.random.default_rng(3)
    shapes = {"table": (INPUTS, WIDTH), "out": (2 * HIDDEN + WIDTH, 1), "out bias": (1,)}
    for side in ("ahead ", "behind "):
        shapes |= {side + "in": (WIDTH, 4 * HIDDEN), side + "again": (HIDDEN, 4 * HIDDEN), side + "bias": (4 * HIDDEN,)}
    w = {k: (random.standard_normal(s) * 0.2).astype(np.float32) for k, s in shapes.items()}
    model = BlockLabeller(w)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in w.items()}
    bags = [_bag(blocks) for blocks, _ in pages]
    labels = [np.array(main, np.float32) for _, main in pages]
    turn = 0
    for _ in range(rounds):
        order = random.permutation(len(pages))
        for k in range(0, len(order), batch):
            some = order[k:k + batch]
            x, real, back = _lay_out([bags[i] @ w["table"] for i in some])
            chance, both, kept, kept_back, reverse = model._forward(x, back)
            target = np.zeros_like(chance)
            for p, i in enumerate(some):
                target[:len(labels[i]), p] = labels[i]
            d = ((chance - target) * real / real.sum())[:, :, None].astype(np.float32)
            grad = {key: np.zeros_like(v) for key, v in w.items()}
            grad["out"] += np.tensordot(both, d, ((0, 1), (0, 1)))
            grad["out bias"] += d.sum()
            d_both = d @ w["out"].T
            d_back = np.take_along_axis(d_both[:, :, HIDDEN:2 * HIDDEN], back[:, :, None], axis=0)
            d_x = d_both[:, :, 2 * HIDDEN:] + _learn(x, d_both[:, :, :HIDDEN], kept, w, "ahead ", grad)
            d_x = d_x + np.take_along_axis(_learn(reverse, d_back, kept_back, w, "behind ", grad), back[:, :, None], axis=0)
            for p, i in enumerate(some):
                grad["table"] += bags[i].T @ d_x[:len(bags[i]), p]
            turn += 1
            for key, (mean, square) in moments.items():
                mean += 0.1 * (grad[key] - mean)
                square += 0.01 * (grad[key]**2 - square)
                w[key] -= rate * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-7)
    return model
