"""A minimal acyclic finite-state transducer (FST) that maps byte strings to their sorted rank.

It is built in one pass over the sorted keys (Daciuk, Mihov, Watson and Watson, 2000). Keys share
states for common prefixes and suffixes. An arc's output counts the keys from its source state that
sort before any key using that arc, so the outputs along a key's path sum to its ordinal.
"""

from collections.abc import Iterable
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TRANSDUCER_SCHEMA = (
    "arcs array<long>, targets array<int>, outputs array<int>, finals array<boolean>"
)


class Transducer(NamedTuple):
    arcs: np.ndarray  # Encoded as 256 * source state + input byte, in ascending order.
    targets: np.ndarray
    outputs: np.ndarray
    finals: (
        np.ndarray
    )  # Whether each state is accepting. The last state is the start state.

    @classmethod
    def build(cls, keys: Iterable[bytes]) -> "Transducer":
        """Build a transducer from distinct, non-empty keys in ascending order."""
        arcs = []
        targets = []
        outputs = []
        finals = []
        key_counts = []
        state_registry = {}

        def register_state(signature: tuple) -> int:
            if signature not in state_registry:
                state = state_registry[signature] = len(finals)
                is_final, *outgoing_arcs = signature
                n_keys = int(is_final)
                for byte, target in outgoing_arcs:
                    arcs.append(state << 8 | byte)
                    targets.append(target)
                    outputs.append(n_keys)
                    n_keys += key_counts[target]
                finals.append(is_final)
                key_counts.append(n_keys)
            return state_registry[signature]

        # States on the previous key's path may still gain arcs. Each is [is_final, *outgoing_arcs].
        path, prev_key = [[False]], b""

        def freeze_suffix(depth: int) -> None:
            for byte in reversed(prev_key[depth:]):
                target = register_state(tuple(path.pop()))
                path[-1].append((byte, target))

        for key in keys:
            if key <= prev_key:
                raise ValueError("Keys must be distinct, ascending and not empty.")
            prefix_length = len(commonprefix([prev_key, key]))
            freeze_suffix(prefix_length)
            path += [[False] for _ in key[prefix_length:]]
            path[-1][0], prev_key = True, key
        freeze_suffix(0)
        register_state(tuple(path[0]))
        return cls(
            np.array(arcs, np.int64),
            np.array(targets, np.int32),
            np.array(outputs, np.int32),
            np.array(finals),
        )

    @classmethod
    def from_row(cls, rows: pa.Table | pa.RecordBatch, row_idx: int) -> "Transducer":
        """Deserialize a transducer from a row that follows ``TRANSDUCER_SCHEMA``."""
        return cls(*(np.array(rows[name][row_idx].values) for name in cls._fields))

    def ordinals(self, keys: pa.Array) -> np.ndarray:
        """Return each key's ordinal, or -1 if not found. Traversal is vectorized across keys."""
        keys = keys.cast(pa.large_binary())
        _, offsets, data = keys.buffers()
        data = np.frombuffer(data or b"", np.uint8)
        pos = np.frombuffer(offsets, np.int64)[keys.offset : keys.offset + len(keys)]
        ends = pos + pc.binary_length(keys).to_numpy()

        ordinals = np.full(len(keys), -1)
        rows = np.flatnonzero((pos < ends) & (len(self.arcs) > 0))
        pos = pos[rows]
        states = np.full(len(rows), len(self.finals) - 1)
        sums = np.zeros_like(rows)
        while len(rows):
            arc_keys = states.astype(np.int64) << 8 | data[pos]
            arc_idx = np.minimum(
                np.searchsorted(self.arcs, arc_keys), len(self.arcs) - 1
            )
            pos = pos + 1
            states = self.targets[arc_idx]
            sums = sums + self.outputs[arc_idx]
            has_arc = self.arcs[arc_idx] == arc_keys
            at_end = pos == ends[rows]
            is_match = has_arc & at_end & self.finals[states]
            ordinals[rows[is_match]] = sums[is_match]
            active = has_arc & ~at_end
            rows = rows[active]
            pos = pos[active]
            states = states[active]
            sums = sums[active]
        return ordinals
