"""Hashed maximum-entropy language model with a class-factored softmax.

P(word | history) = P(class | history) * P(word | class, history).  The most frequent
words fill ``CLASSES`` classes of ``CLASS_WORDS`` words each; all others share one
more class, inside which their counts decide.  Histories are hashed features: the word
before, the two words before, and the word before the last one alone (a skip).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from loanrisk.llm.text import Words, mix

CLASSES = 32
CLASS_WORDS = 32
#: Rows of hashed weights for each of the two softmaxes, whatever the size of the corpus:
#: the larger it is, the more histories share a row.
ROWS = 1 << 15
FEATURES = 3
STEP_TOKENS = 1 << 15
RATE = 0.1

#: Hash of the token that ends each text.
END = np.uint64(0x5EEDE0D)


@dataclass
class Tokens:
    """Tokens of consecutive texts: word hashes, each text's end, and histories."""

    code: np.ndarray
    row: np.ndarray
    history: np.ndarray  # (tokens, FEATURES) hashes


def tokens(found: Words) -> Tokens:
    rows = len(found.first) - 1
    code = np.insert(found.hash, found.first[1:], END)
    first = found.first[:-1] + np.arange(rows)
    row = np.repeat(np.arange(rows), np.diff(found.first) + 1)
    place = np.arange(len(code)) - first[row]
    one, two = np.roll(code, 1), np.roll(code, 2)
    one[place < 1], two[place < 2] = END, END
    history = np.stack([mix(one), mix(one * np.uint64(3) + mix(two)), mix(two ^ np.uint64(0xA5A5))], axis=1)
    return Tokens(code, row, history)


def _softmax_log(logits: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


class MaxentModel:
    """Weights over the classes (rows 0 to ROWS) and inside them (the next ROWS)."""

    def __init__(self, frequent: np.ndarray, others: float):
        """``frequent``: counts of the most frequent words, largest first; ``others``:
        count of all other tokens.  They are the model's first guess."""
        slots = np.full(CLASSES * CLASS_WORDS, 1e-9)
        slots[:len(frequent)] = frequent[:len(slots)]
        slots = slots.reshape(CLASSES, CLASS_WORDS)
        self.class_bias = np.log(np.append(slots.sum(axis=1), others + 1)).astype(np.float32)
        self.slot_bias = np.log(slots).astype(np.float32)
        self.weights = np.zeros((2 * ROWS, CLASSES + 1), np.float32)

    def _rows(self, history: np.ndarray, group: np.ndarray | None = None) -> np.ndarray:
        if group is None:
            return (history % np.uint64(ROWS)).astype(np.int64)
        return (mix(history + group[:, None].astype(np.uint64)) % np.uint64(ROWS)).astype(np.int64) + ROWS

    def _logits(self, rows: np.ndarray, width: int) -> np.ndarray:
        total = self.weights[rows[:, 0], :width]
        for i in range(1, FEATURES):
            total = total + self.weights[rows[:, i], :width]
        return total

    def log_chance(self, history: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Natural log of P(class) * P(word | class); for words past the frequent
        ones (by rank) the second factor is left out."""
        out = np.empty(len(rank), np.float64)
        for i in range(0, len(rank), STEP_TOKENS):
            part, past = rank[i:i + STEP_TOKENS], history[i:i + STEP_TOKENS]
            group = np.minimum(part // CLASS_WORDS, CLASSES)
            chance = _softmax_log(self._logits(self._rows(past), CLASSES + 1) + self.class_bias)
            found = chance[np.arange(len(part)), group].astype(np.float64)
            at = np.flatnonzero(group < CLASSES)
            inner = self._logits(self._rows(past[at], group[at]), CLASS_WORDS) + self.slot_bias[group[at]]
            found[at] += _softmax_log(inner)[np.arange(len(at)), part[at] % CLASS_WORDS]
            out[i:i + STEP_TOKENS] = found
        return out


class Trainer:
    """Gradient steps on one part of the corpus, from shared weights."""

    def __init__(self, model: MaxentModel):
        self.model, self.start = model, model.weights
        model.weights = model.weights.copy()
        self.square = np.full_like(model.weights, 1e-4)
        self.seen = np.zeros(len(model.weights), np.float32)

    def _step(self, rows: np.ndarray, logits: np.ndarray, target: np.ndarray) -> None:
        slope = np.exp(_softmax_log(logits))
        slope[np.arange(len(target)), target] -= 1
        width = slope.shape[1]
        flat = rows.T.ravel()
        uses = np.bincount(flat, minlength=len(self.seen))
        touched = np.flatnonzero(uses)
        uses = uses[touched]
        total = np.stack([np.bincount(flat, np.tile(column, FEATURES), len(self.seen))[touched]
                          for column in np.ascontiguousarray(slope.T)], axis=1).astype(np.float32)
        total /= np.sqrt(uses, dtype=np.float32)[:, None]  # a frequent feature takes longer steps, but not in proportion
        square = self.square[touched, :width] + total**2
        self.square[touched, :width] = square
        self.model.weights[touched, :width] -= RATE * total / np.sqrt(square)
        self.seen[touched] += uses

    def learn(self, history: np.ndarray, rank: np.ndarray) -> None:
        model = self.model
        for i in range(0, len(rank), STEP_TOKENS):
            part, past = rank[i:i + STEP_TOKENS], history[i:i + STEP_TOKENS]
            group = np.minimum(part // CLASS_WORDS, CLASSES)
            rows = model._rows(past)
            self._step(rows, model._logits(rows, CLASSES + 1) + model.class_bias, group)
            at = np.flatnonzero(group < CLASSES)
            if len(at):
                rows = model._rows(past[at], group[at])
                self._step(rows, model._logits(rows, CLASS_WORDS) + model.slot_bias[group[at]], part[at] % CLASS_WORDS)

    def change(self) -> np.ndarray:
        """Change of each row times its uses, and its uses: sums over parts give
        the mean change."""
        return np.column_stack([(self.model.weights - self.start) * self.seen[:, None], self.seen])
