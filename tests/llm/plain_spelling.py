"""Reference spelling-variant grouping that enumerates every edit of every word instead of using an index."""


def find_similar_words(word, vocabulary, alphabet):
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    edits = {
        prefix + letter + suffix[skipped:]
        for prefix, suffix in splits
        for letter in ("", *alphabet)
        for skipped in (0, 1)
    }
    return [
        candidate
        for candidate in edits
        if candidate in vocabulary and candidate != word
    ]


def group_variants(counts, min_length=5, min_count=3):
    """Return ``(word, form, root, n, n_near, form_n)`` rows for a ``{word: occurrences}`` mapping."""
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbors = {word: find_similar_words(word, counts, alphabet) for word in counts}
    top_neighbors = {
        word: min(candidates, key=lambda neighbor: (-counts[neighbor], neighbor))
        for word, candidates in neighbors.items()
        if candidates
    }
    forms = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if counts[neighbor] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        (
            word,
            forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(forms.get(word)),
        )
        for word, n in counts.items()
    ]
