"""An append-only Merkle tree that incrementally builds inclusion proofs (witnesses) for its leaves."""

import hashlib
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple


@dataclass(slots=True)
class Step:
    """One level of an inclusion proof: the digests of a node's left and right siblings."""

    left: str
    right: str = ""


class Subtree(NamedTuple):
    """The root digest of a completed subtree and the inclusion proofs for its leaves."""

    digest: str
    witnesses: list[list[Step]]


class Frontier:
    """The right edge of a partial tree: at each height, the siblings not yet hashed into a parent.

    All proofs of a pending subtree share their last step, so a new sibling updates them at once.
    """

    def __init__(self, arity: int) -> None:
        self._arity = arity
        self._runs: defaultdict[int, list[tuple[Subtree, Step]]] = defaultdict(list)

    def append(self, subtree: Subtree, height: int = 0) -> None:
        """Append a leaf or subtree. It must be aligned: no lower level may have pending nodes."""
        if min(self._runs, default=height) < height:
            raise ValueError(
                f"a subtree of height {height} cannot follow an open lower run"
            )
        siblings = self._runs[height]
        step = Step("".join(sibling.digest for sibling, _ in siblings))
        for proof in subtree.witnesses:
            proof.append(step)
        for _, sibling_step in siblings:
            sibling_step.right += subtree.digest
        siblings.append((subtree, step))
        if len(siblings) == self._arity:
            self._complete(height)

    def close(self, least_height: int = 0) -> Subtree:
        """Hash incomplete sibling groups until a single root remains at ``least_height`` or above."""
        while True:
            height = min(self._runs)
            if height >= least_height and sum(map(len, self._runs.values())) == 1:
                root, _ = self._runs.pop(height)[0]
                return Subtree(root.digest, [proof[:-1] for proof in root.witnesses])
            self._complete(height)

    def _complete(self, height: int) -> None:
        children = [subtree for subtree, _ in self._runs.pop(height)]
        digest = hashlib.sha256(
            "".join(child.digest for child in children).encode()
        ).hexdigest()
        proofs = [proof for child in children for proof in child.witnesses]
        self.append(Subtree(digest, proofs), height + 1)


def build_tree(
    digests: Iterable[str], arity: int, least_height: int, witnessed: bool
) -> Subtree:
    """Build a Merkle tree from one or more leaf digests, with inclusion proofs if ``witnessed``."""
    frontier = Frontier(arity)
    for digest in digests:
        frontier.append(Subtree(digest, [[]] if witnessed else []))
    return frontier.close(least_height)
