"""Single-process reference implementation of the Merkle manifest, built level by level."""

import hashlib


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def hash_leaf(*fields):
    texts = (None if field is None else str(field) for field in fields)
    return digest(
        *("-" if text is None else f"{len(text.encode())}:{text}" for text in texts)
    )


def build_tree(nodes, fanout):
    """Return the root and each node's inclusion proof, as (left, right) siblings per level."""
    indices, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        for proof, index in zip(proofs, indices):
            start = index - index % fanout
            proof.append(
                (
                    "".join(nodes[start:index]),
                    "".join(nodes[index + 1 : start + fanout]),
                )
            )
        nodes = [
            digest(*nodes[start : start + fanout])
            for start in range(0, len(nodes), fanout)
        ]
        indices = [index // fanout for index in indices]
    return nodes[0], proofs


def manifest(rows, fanout=16):
    """Append position, subroot, root and proof to each (key, group, leaf) row."""
    groups = {}
    for row in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[2])):
        groups.setdefault(row[1], []).append(row)
    group_names = sorted(
        groups, key=lambda name: (name is not None, (name or "").encode())
    )
    subtrees = [
        build_tree([row[2] for row in groups[name]], fanout) for name in group_names
    ]
    root, subroot_proofs = build_tree([subroot for subroot, _ in subtrees], fanout)
    return [
        (*row, position, subroot, root, proofs[position] + subroot_proof)
        for name, (subroot, proofs), subroot_proof in zip(
            group_names, subtrees, subroot_proofs
        )
        for position, row in enumerate(groups[name])
    ]


def fold(node, proof):
    for left_siblings, right_siblings in proof:
        node = digest(left_siblings, node, right_siblings)
    return node
