"""A small neural tagger that marks spans of characters: two recurrent layers, one for each reading
direction, score every label at every character, and a conditional random field weighs which labels
follow each other. It is trained with numpy from texts whose spans are known.

Texts are read in windows of equal length. Windows overlap by half; the label probabilities that they
give a character are put together over the whole text before spans are read from them.
"""

from __future__ import annotations

import string

import numpy as np

WINDOW = 96
HIDDEN = 24
# Signs that the tagger tells apart. All digits are one sign, and so are all letters beyond ASCII.
SIGNS = "\0" + string.ascii_lowercase + "0é \n" + string.punctuation
SIGN_OF = np.full(128, SIGNS.index(" "), np.int64)
SIGN_OF[[ord(c) for c in SIGNS if c.isascii()]] = [i for i, c in enumerate(SIGNS) if c.isascii()]
SIGN_OF[[ord(c) for c in string.ascii_uppercase]] = [SIGNS.index(c) for c in string.ascii_lowercase]
SIGN_OF[[ord(c) for c in string.digits]] = SIGNS.index("0")

Spans = list[tuple[int, int, int]]  # kind, begin, end


def signs(texts: list[str], width: int = WINDOW) -> np.ndarray:
    """The signs of each text, filled up to ``width``."""
    codes = np.array(texts, f"U{width}").view(np.uint32).reshape(len(texts), width)
    return np.where(codes < 128, SIGN_OF[np.minimum(codes, 127)], SIGNS.index("é"))


def labels(spans: list[Spans], width: int = WINDOW) -> np.ndarray:
    """0 outside of spans; ``1 + 2 * kind`` at a span's first character and one more inside of it."""
    found = np.zeros((len(spans), width), np.int64)
    for row, own in zip(found, spans, strict=True):
        for kind, begin, end in own:
            row[begin:end] = 2 + 2 * kind
            row[begin] -= 1
    return found


def total(scores: np.ndarray, axis: int) -> np.ndarray:
    """log(sum(exp(scores)))."""
    top = scores.max(axis=axis, keepdims=True)
    return np.log(np.exp(scores - top).sum(axis=axis)) + top.squeeze(axis)


class Layer:
    """A recurrent layer with gates that reads signs from first to last."""

    def __init__(self, weights: dict[str, np.ndarray], name: str):
        self.name, self.own, self.back = name, weights[f"{name}_signs"], weights[f"{name}_state"]

    def read(self, x: np.ndarray) -> np.ndarray:
        """States (characters x texts x hidden)."""
        size, put = len(self.back), self.own[x]
        self.x, self.states = x, np.zeros((len(x) + 1, x.shape[1], size), put.dtype)
        self.memory, self.gates = np.zeros_like(self.states), np.empty_like(put)
        for t, gates in enumerate(put):
            gates += self.states[t] @ self.back
            opened = 1 / (1 + np.exp(-gates[:, :3 * size]))
            content = np.tanh(gates[:, 3 * size:])
            self.gates[t, :, :3 * size], self.gates[t, :, 3 * size:] = opened, content
            self.memory[t + 1] = opened[:, :size] * self.memory[t] + opened[:, size:2 * size] * content
            self.states[t + 1] = opened[:, 2 * size:] * np.tanh(self.memory[t + 1])
        return self.states[1:]

    def learn(self, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the layer's weights from those of its states in the last ``read``."""
        keep, new, out, content = np.split(self.gates, 4, axis=2)
        shown = np.tanh(self.memory[1:])
        # How the gates change with the memory, and with the state for the gate that shows the memory.
        by_memory = np.concatenate([self.memory[:-1] * keep * (1 - keep), content * new * (1 - new), np.zeros_like(out), new * (1 - content ** 2)], axis=2)
        by_state, to_memory = shown * out * (1 - out), out * (1 - shown ** 2)
        size, changes = len(self.back), np.empty_like(self.gates)
        state, memory, turned = 0, 0, np.ascontiguousarray(self.back.T)
        for t in range(len(wanted) - 1, -1, -1):
            state = wanted[t] + state
            memory = memory + state * to_memory[t]
            changes[t] = by_memory[t] * np.tile(memory, 4)
            changes[t, :, 2 * size:3 * size] = state * by_state[t]
            state, memory = changes[t] @ turned, memory * keep[t]
        changes, before = changes.reshape(-1, 4 * size), self.states[:-1].reshape(-1, size)
        signs_read = (self.x.reshape(-1, 1) == np.arange(len(self.own))).astype(changes.dtype)
        return {f"{self.name}_signs": signs_read.T @ changes, f"{self.name}_state": before.T @ changes}


class SpanTagger:
    """Marks spans of ``kinds`` kinds. ``weights`` holds all that was learned."""

    def __init__(self, kinds: int, weights: dict[str, np.ndarray] | None = None, seed: int = 0):
        self.labels = 1 + 2 * kinds
        random = np.random.default_rng(seed)
        shapes = {"out": (2 * HIDDEN, self.labels), "bias": (self.labels,), "follow": (self.labels, self.labels)}
        for name in ("ahead", "behind"):
            shapes |= {f"{name}_signs": (len(SIGNS), 4 * HIDDEN), f"{name}_state": (HIDDEN, 4 * HIDDEN)}
        self.weights = weights or {k: random.normal(0, 0.2, s).astype(np.float32) for k, s in shapes.items()}

    def _scores(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[Layer]]:
        layers = [Layer(self.weights, name) for name in ("ahead", "behind")]
        states = np.concatenate([layers[0].read(x), layers[1].read(x[::-1])[::-1]], axis=2)
        return states @ self.weights["out"] + self.weights["bias"], states, layers

    def _weighed(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log weights of all label sequences up to and from each character, and of all in each text."""
        follow, ahead, behind = self.weights["follow"], [scores[0]], [np.zeros_like(scores[0])]
        for now in scores[1:]:
            ahead.append(now + total(ahead[-1][:, :, None] + follow, axis=1))
        for now in scores[:0:-1]:
            behind.append(total(follow + (now + behind[-1])[:, None, :], axis=2))
        return np.stack(ahead), np.stack(behind[::-1]), total(ahead[-1], axis=1)

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """The probability of each label at each character of ``x`` (texts x characters)."""
        ahead, behind, whole = self._weighed(self._scores(x.T)[0])
        return np.exp(ahead + behind - whole[:, None]).transpose(1, 0, 2)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log probability of the labels ``y`` (characters x texts), and its gradients."""
        scores, states, layers = self._scores(x)
        follow, (ahead, behind, whole) = self.weights["follow"], self._weighed(scores)
        pairs = ahead[:-1, :, :, None] + follow + (scores[1:] + behind[1:])[:, :, None, :] - whole[:, None, None]
        follow_change = np.exp(pairs).sum(axis=(0, 1))
        np.add.at(follow_change, (y[:-1], y[1:]), -1)
        at = np.arange(y.shape[0])[:, None], np.arange(y.shape[1]), y
        loss = whole.sum() - scores[at].sum() - follow[y[:-1], y[1:]].sum()
        change = np.exp(ahead + behind - whole[:, None])
        change[at] -= 1
        wanted = change @ self.weights["out"].T
        found = {"out": np.einsum("tbh,tbk->hk", states, change), "bias": change.sum(axis=(0, 1)), "follow": follow_change}
        found |= layers[0].learn(wanted[:, :, :HIDDEN]) | layers[1].learn(wanted[::-1, :, HIDDEN:])
        return float(loss) / x.shape[1], {k: v / x.shape[1] for k, v in found.items()}

    def fit(self, texts: list[str], spans: list[Spans], rounds: int = 12, batch: int = 64, rate: float = 0.03, seed: int = 0) -> float:
        """Learn from texts of up to ``WINDOW`` characters and their spans; returns the last round's loss."""
        x, y, random = signs(texts), labels(spans), np.random.default_rng(seed)
        # Gradients fade over many characters; the smallest single-precision numbers are slow to compute with.
        self.weights = {k: v.astype(np.float64) for k, v in self.weights.items()}
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        step, losses = 0, []
        steps = rounds * -(-len(x) // batch)
        for _ in range(rounds):
            order, losses = random.permutation(len(x)), []
            for begin in range(0, len(x), batch):
                some = order[begin:begin + batch]
                loss, changes = self._gradients(x[some].T, y[some].T)
                losses.append(loss)
                step += 1
                size = min(1.0, 5 / np.sqrt(sum(float((g ** 2).sum()) for g in changes.values())))
                for k, g in changes.items():
                    mean[k] = 0.9 * mean[k] + 0.1 * size * g
                    square[k] = 0.99 * square[k] + 0.01 * (size * g) ** 2
                    move = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-6)
                    self.weights[k] -= rate * (1 - step / (steps + 1)) * move
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        return float(np.mean(losses)) if losses else 0.0

    def spans(self, texts: list[str], where: list[np.ndarray], batch: int = 1024) -> list[Spans]:
        """The spans in each text. ``where`` gives the characters around which spans are looked for: only
        windows that hold one of them are read."""
        half = WINDOW // 2
        windows = [(i, int(w) * half) for i, at in enumerate(where) for w in np.unique(np.concatenate([at // half, at // half - 1])) if w >= -1]
        found: list[Spans] = [[] for _ in texts]
        sums: dict[tuple[int, int], np.ndarray] = {}  # label probabilities of each half window
        # Characters in the middle of a window have more of their surroundings in sight and count more.
        weight = np.minimum(np.arange(1, WINDOW + 1), np.arange(WINDOW, 0, -1))[:, None].astype(np.float32)

        def close(upto: int) -> None:
            """Read the spans of texts before ``upto``, whose windows are all summed."""
            ready = sorted(k for k in sums if k[0] < upto)
            if ready:
                best = np.argmax(np.stack([sums.pop(k) for k in ready]), axis=2)
                at = np.array([b for _, b in ready])[:, None] + np.arange(half)
                owner = np.repeat([i for i, _ in ready], half)
                best, at = best.ravel(), at.ravel()
                kind = (best + 1) // 2
                new = (kind[1:] != kind[:-1]) | (best[1:] % 2 == 1) | (at[1:] != at[:-1] + 1) | (owner[1:] != owner[:-1])
                begins = np.flatnonzero(np.concatenate([[True], new]))
                ends = np.append(begins[1:], len(best)) - 1
                for b, e in zip(begins[kind[begins] > 0].tolist(), ends[kind[begins] > 0].tolist(), strict=True):
                    found[owner[b]].append((int(kind[b]) - 1, int(at[b]), int(at[e]) + 1))

        for begin in range(0, len(windows), batch):
            some = windows[begin:begin + batch]
            close(some[0][0])
            cut = ["\0" * -b + texts[i][max(b, 0):b + WINDOW] for i, b in some]
            for (i, b), p in zip(some, self.probabilities(signs(cut)) * weight, strict=True):
                for start, part in ((b, p[:half]), (b + half, p[half:])):
                    if start >= 0:
                        sums[i, start] = sums.get((i, start), 0) + part
        close(len(texts))
        return found
