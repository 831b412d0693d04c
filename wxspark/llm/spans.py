"""Places of regular-expression matches in a text, as column expressions."""

from __future__ import annotations

#: Matches whose places are summed up in one go: arrays are copied as they grow, so they are kept short.
TOGETHER = 256


def match_spans(text: str, pattern: str) -> str:
    """SQL for the leftmost non-overlapping matches in ``text`` as ``array<struct<s:int,e:int,hit:string>>``.

    ``text`` and ``pattern`` are SQL expressions. Starts and ends are code
    points from 0, ends exclusive. The text between the matches gives their
    places: a match starts where all earlier pieces and matches end. These
    lengths are summed up for parts of the matches first, then within each.
    """
    matches = f"""
        zip_with(split({text}, {pattern}, -1), regexp_extract_all({text}, {pattern}, 0),
            (gap, hit) -> named_struct('gap', length(gap), 'hit', hit, 'size', coalesce(length(hit), 0)))
    """
    # One-element arrays give an expression a name, so that it is computed once.
    parts = f"""
        transform(array({matches}), all -> transform(
            sequence(0, (size(all) - 1) div {TOGETHER}), i -> slice(all, i * {TOGETHER} + 1, {TOGETHER})))[0]
    """
    starts = """
        aggregate(parts, array(0), (ends, part) -> array_append(ends,
            element_at(ends, -1) + aggregate(part, 0, (sum, x) -> sum + x.gap + x.size)))
    """
    places = """
        aggregate(part, named_struct('at', start, 'found', cast(array() as array<struct<s:int,e:int,hit:string>>)),
            (acc, x) -> if(x.hit is null, acc, named_struct(
                'at', acc.at + x.gap + x.size,
                'found', array_append(acc.found, named_struct('s', acc.at + x.gap, 'e', acc.at + x.gap + x.size, 'hit', x.hit)))),
            acc -> acc.found)
    """
    return f"""
        transform(array({parts}), parts -> flatten(zip_with(parts, slice({starts}, 1, size(parts)), (part, start) -> {places})))[0]
    """
