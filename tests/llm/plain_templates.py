"""Pure Python reference implementation of the path template tree, using the default settings."""

import re
from collections import defaultdict
from math import sqrt

GRADE_WILDCARDS = ["{good}", "{fair}", "{poor}", "{bad}"]


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def count_labels(labels: list) -> tuple[int, int]:
    """Return the counts of bad (True) labels and non-null labels."""
    return labels.count(True), len(labels) - labels.count(None)


def find_sibling_merges(labels_by_segment: dict[str, list]) -> dict[str, str]:
    """Map each mergeable sibling segment to its wildcard, based on the labels in its subtree."""

    def choose_wildcard(segment):
        n_bad, n_known = count_labels(labels_by_segment[segment])
        if segment in ["*", *GRADE_WILDCARDS]:
            return segment
        return (
            "*"
            if len(labels_by_segment[segment]) < 4
            else (
                GRADE_WILDCARDS[int(4 * n_bad / (n_known + 0.5))]
                if n_known >= 5
                else None
            )
        )

    merges = {}
    for wildcard, group in group_by_key(
        (choose_wildcard(segment), segment) for segment in labels_by_segment
    ).items():
        group_bad, group_known = count_labels(
            [label for segment in group for label in labels_by_segment[segment]]
        )
        bad_rate = (group_bad + 1) / (group_known + 2)
        for segment in set(group) - {wildcard} if wildcard else ():
            n_bad, n_known = count_labels(labels_by_segment[segment])
            is_similar = abs(n_bad - n_known * bad_rate) <= 2 * sqrt(
                n_known * bad_rate * (1 - bad_rate)
            )
            if len(group) >= 8 if wildcard == "*" else len(group) > 1 and is_similar:
                merges[segment] = wildcard
    return merges


def generalise_paths(
    pages: list[tuple[list[str], bool | None]], depth: int = 0
) -> bool:
    """Apply the shallowest merge on each path in place, and return whether any path changed."""
    children = group_by_key(
        (segments[depth], (segments, label))
        for segments, label in pages
        if len(segments) > depth
    )
    merges = find_sibling_merges(
        {
            segment: [label for _, label in child_pages]
            for segment, child_pages in children.items()
        }
    )
    subtrees_changed = [
        generalise_paths(child_pages, depth + 1)
        for segment, child_pages in children.items()
        if segment not in merges
    ]
    for segment, wildcard in merges.items():
        for segments, _ in children[segment]:
            segments[depth] = wildcard
    return bool(merges) or any(subtrees_changed)


def build_templates(
    rows: list[tuple[str, str, bool | None]],
) -> dict[tuple[str, str], tuple[str, float]]:
    """Map each (host, path) to its template and purity, given (host, path, label) rows."""
    result = {}
    for host, host_rows in group_by_key(
        (host, (path, label)) for host, path, label in rows
    ).items():
        pages = [
            (re.findall("[^/]+", re.sub("[0-9]+", "{n}", path)), label)
            for path, label in host_rows
        ]
        while generalise_paths(pages):
            continue
        host_bad, host_known = count_labels([label for _, label in host_rows])
        labels_by_template = group_by_key(
            ("/".join(segments), label) for segments, label in pages
        )
        for (path, _), (segments, _) in zip(host_rows, pages):
            n_bad, n_known = count_labels(labels_by_template["/".join(segments)])
            result[host, path] = f"/{'/'.join(segments)}", (
                n_bad + 4 * host_bad / (host_known + 4)
            ) / (n_known + 4)
    return result
