"""A small gated recurrent network over word ids, in numpy.

Words are coded as ids: the ``FREQUENT`` most frequent ones have an id of their
own, the others one for each of ``RARE`` kinds.  The output softmax is factored:
first the class of the next word (``FREQUENT / WIDTH`` classes of frequent words,
then the rare kinds), then the word within a class of frequent ones.
"""

from __future__ import annotations

import numpy as np

HIDDEN = 24
FREQUENT, WIDTH, RARE = 1024, 32, 32
GROUPS = FREQUENT // WIDTH
CLASSES = GROUPS + RARE
START = FREQUENT + RARE               # input before the first word
STEPS = 24                            # length of a window; gradients stop at its start, the state does not
SCORED = 8192                         # words scored together; few long documents are read in longer windows

SHAPES = {"x": (START + 1, 3 * HIDDEN), "u": (HIDDEN, 3 * HIDDEN), "b": (3 * HIDDEN,),
          "c": (HIDDEN, CLASSES), "d": (CLASSES,), "f": (GROUPS, HIDDEN, WIDTH), "g": (GROUPS, WIDTH)}


def class_of(ids: np.ndarray) -> np.ndarray:
    return np.where(ids < FREQUENT, ids // WIDTH, ids - FREQUENT + GROUPS)


def initial_weights(seed: int = 7) -> np.ndarray:
    rng = np.random.default_rng(seed)
    return np.concatenate([(rng.normal(0, 0.1, shape) if name in "xucf" else np.zeros(shape)).ravel()
                           for name, shape in SHAPES.items()]).astype(np.float32)


def unpacked(weights: np.ndarray) -> dict[str, np.ndarray]:
    """Views into one flat array of weights."""
    found, at = {}, 0
    for name, shape in SHAPES.items():
        size = int(np.prod(shape))
        found[name] = weights[at:at + size].reshape(shape)
        at += size
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def run_window(w: dict, inputs: np.ndarray, state: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each step of ``inputs (steps, lanes)``, from ``state (lanes, hidden)``."""
    h, states = state, np.empty((*inputs.shape, HIDDEN), dtype=state.dtype)
    gate_weights, new_weights = np.ascontiguousarray(w["u"][:, :2 * HIDDEN]), np.ascontiguousarray(w["u"][:, 2 * HIDDEN:])
    for t, ids in enumerate(inputs):
        given = w["x"][ids] + w["b"]
        gates = _sigmoid(given[:, :2 * HIDDEN] + h @ gate_weights)
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN:] + (reset * h) @ new_weights)
        if trace is not None:
            trace.append((h, keep, reset, new))
        h = new + keep * (h - new)
        states[t] = h
    return states


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    logits = logits - logits.max(axis=1, keepdims=True)
    return logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))


def word_scores(w: dict, states: np.ndarray, ids: np.ndarray, grads: tuple[dict, np.ndarray] | None = None) -> np.ndarray:
    """Natural log probability of each id (a rare id: of its kind) after its state.

    With ``grads``, adds the gradients of the negative sum to its weights and states.
    """
    rows, kind = np.arange(len(ids)), class_of(ids)
    logp = _log_softmax(states @ w["c"] + w["d"])
    score = logp[rows, kind].astype(np.float64)
    if grads:
        slope = np.exp(logp)
        slope[rows, kind] -= 1
        grads[0]["c"] += states.T @ slope
        grads[0]["d"] += slope.sum(axis=0)
        grads[1][:] += slope @ w["c"].T
    order = np.argsort(kind, kind="stable")
    bounds = np.searchsorted(kind[order], np.arange(GROUPS + 1))
    for group in np.flatnonzero(np.diff(bounds)):
        at = order[bounds[group]:bounds[group + 1]]
        word, own = ids[at] % WIDTH, np.arange(len(at))
        logp = _log_softmax(states[at] @ w["f"][group] + w["g"][group])
        score[at] += logp[own, word]
        if grads:
            slope = np.exp(logp)
            slope[own, word] -= 1
            grads[0]["f"][group] += states[at].T @ slope
            grads[0]["g"][group] += slope.sum(axis=0)
            grads[1][at] += slope @ w["f"][group].T
    return score


def window_gradient(flat: np.ndarray, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray):
    """Mean loss of a window, its gradient by truncated backpropagation, and the last state."""
    w, trace = unpacked(flat), []
    states = run_window(w, inputs, state, trace)
    gradient = np.zeros_like(flat)
    g = unpacked(gradient)
    of_states = np.zeros((targets.size, HIDDEN), dtype=flat.dtype)
    loss = -word_scores(w, states.reshape(-1, HIDDEN), targets.ravel(), (g, of_states)).mean()
    of_states = of_states.reshape(states.shape)
    slopes, back = np.empty((*inputs.shape, 3 * HIDDEN), dtype=flat.dtype), np.zeros_like(state)
    gate_weights, new_weights = w["u"][:, :2 * HIDDEN].T.copy(), w["u"][:, 2 * HIDDEN:].T.copy()
    for t in reversed(range(len(inputs))):
        h, keep, reset, new = trace[t]
        dh = of_states[t] + back
        d_new = dh * (1 - keep) * (1 - new * new)
        through = d_new @ new_weights
        slopes[t, :, :HIDDEN] = dh * (h - new) * keep * (1 - keep)
        slopes[t, :, HIDDEN:2 * HIDDEN] = through * h * reset * (1 - reset)
        slopes[t, :, 2 * HIDDEN:] = d_new
        back = dh * keep + through * reset + slopes[t, :, :2 * HIDDEN] @ gate_weights
    slopes = slopes.reshape(-1, 3 * HIDDEN)
    before = np.concatenate([state[None], states[:-1]]).reshape(-1, HIDDEN)
    resets = np.concatenate([reset for _, _, reset, _ in trace])
    order = np.argsort(inputs, axis=None, kind="stable")
    seen, first = np.unique(inputs.ravel()[order], return_index=True)
    g["x"][seen] = np.add.reduceat(slopes[order], first)
    g["b"][:] = slopes.sum(axis=0)
    g["u"][:, :2 * HIDDEN] = before.T @ slopes[:, :2 * HIDDEN]
    g["u"][:, 2 * HIDDEN:] = (resets * before).T @ slopes[:, 2 * HIDDEN:]
    return loss, gradient / targets.size, states[-1]


def train(flat: np.ndarray, ids: np.ndarray, lanes: int = 64, rate: float = 0.01, updates: int = 300) -> np.ndarray:
    """Learn from a stream of ids, read in ``lanes`` parallel parts, with Adam.

    Reads the whole stream, and a short one again until ``updates`` windows are done.
    """
    lanes = max(1, min(lanes, len(ids) // (4 * STEPS)))
    length = len(ids) // lanes
    stream = ids[:length * lanes].reshape(lanes, length).T
    flat, first, second = flat.copy(), np.zeros_like(flat), np.zeros_like(flat)
    before = np.concatenate([np.full((1, lanes), START), stream[:-1]])
    windows = -(-length // STEPS)
    for n in range(1, windows * max(1, -(-updates // max(windows, 1))) + 1):
        at = (n - 1) % windows * STEPS
        if not at:
            state = np.zeros((lanes, HIDDEN), dtype=flat.dtype)
        _, slope, state = window_gradient(flat, before[at:at + STEPS], stream[at:at + STEPS], state)
        slope *= min(1.0, 1.0 / max(float(np.linalg.norm(slope)), 1e-9))
        first += 0.1 * (slope - first)
        second += 0.01 * (slope * slope - second)
        flat -= rate * (first / (1 - 0.9**n)) / (np.sqrt(second / (1 - 0.99**n)) + 1e-6)
    return flat


def document_scores(flat: np.ndarray, ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log probability of each document ``ids[first[i]:first[i + 1]]``.

    Documents are read side by side in windows; each carries its state to its end.
    """
    w, lengths = unpacked(flat), np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    lengths, starts = lengths[order], first[:-1][order]
    score = np.zeros(len(order))
    state = np.zeros((len(order), HIDDEN), dtype=flat.dtype)
    at, longest = 0, int(lengths.max(initial=0))
    while at < longest:
        lanes = int(np.searchsorted(-lengths, -at, side="left"))            # longer than ``at``
        steps = np.arange(at, min(at + max(STEPS, SCORED // lanes), longest))[:, None]
        valid = steps < lengths[:lanes]
        place = np.where(valid, starts[:lanes] + steps, 0)
        inputs = np.where(steps > 0, ids[np.maximum(place - 1, 0)], START)
        states = run_window(w, inputs, state[:lanes])
        state = states[-1]
        lane = np.broadcast_to(np.arange(lanes), valid.shape)[valid]
        score[:lanes] += np.bincount(lane, word_scores(w, states[valid], ids[place[valid]]), minlength=lanes)
        at += len(steps)
    result = np.zeros(len(order))
    result[order] = score
    return result
