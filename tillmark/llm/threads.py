"""Detect reader comments by DOM structure when no tag or class identifies them.

A *comment* is a short block that starts with a signature: a few words that are neither a heading
nor a paragraph, and whose markup differs from the text below them. A *thread* contains only
headings and several comments with similar markup. Some text precedes it, and no paragraph follows.
"""

from collections import Counter

from tillmark.llm.dom import HEADINGS, Node

_COMMENT_TAGS = ("div", "article")
_MAX_SIGNATURE_CHARS = 40
_RUNS_PER_COMMENT = range(2, 6)


def remove_comment_threads(nodes: list[Node]) -> list[Node]:
    """Remove comment threads from the tree in place and return the remaining nodes in order."""
    first_run = {}
    last_run = {}
    run_counts = Counter()
    for node in reversed(nodes):
        if node.text:
            first_run[node], last_run[node], run_counts[node] = node, node, 1
        if node in run_counts:
            first_run[node.parent] = first_run[node]
            last_run.setdefault(node.parent, last_run[node])
            run_counts[node.parent] += run_counts[node]

    def is_comment(node: Node) -> bool:
        is_short_block = (
            node.tag in _COMMENT_TAGS and run_counts[node] in _RUNS_PER_COMMENT
        )
        return is_short_block and _is_signature(first_run[node], above=last_run[node])

    threads = set()
    parents_with_later_paragraph = set()
    for node in reversed(_nodes_after_first_text(nodes)):
        if node.tag == "p":
            parents_with_later_paragraph.add(node.parent)
        elif len(node.children) > 1 and node.parent not in parents_with_later_paragraph:
            blocks = [
                child
                for child in node.children
                if child in run_counts and child.tag not in HEADINGS
            ]
            if len(blocks) > 1 and all(
                is_comment(b) and b.is_like(blocks[0]) for b in blocks
            ):
                threads.add(node)
    return _remove_subtrees(nodes, threads) if threads else nodes


def _is_signature(run: Node, above: Node) -> bool:
    is_prose = run.parent.tag == "p" or run.parent.tag in HEADINGS
    return (
        run.chars <= _MAX_SIGNATURE_CHARS
        and not is_prose
        and not run.parent.is_like(above.parent)
    )


def _nodes_after_first_text(nodes: list[Node]) -> list[Node]:
    """Return the nodes after the first body text, searching from the title if there is one."""
    title_index = next((i for i, node in enumerate(nodes) if node.tag == "h1"), 0)
    for i in range(title_index, len(nodes)):
        if nodes[i].chars > nodes[i].link_chars and nodes[i].parent.tag not in HEADINGS:
            return nodes[i + 1 :]
    return []


def _remove_subtrees(nodes: list[Node], subtrees: set[Node]) -> list[Node]:
    remaining = {nodes[0]: None}
    for node in nodes[1:]:
        if node.parent in remaining and node not in subtrees:
            remaining[node] = None
    for parent in {subtree.parent for subtree in subtrees}:
        parent.children = [child for child in parent.children if child not in subtrees]
    return list(remaining)
