"""Brute-force reference for the spelling variant join that enumerates the single-character edits of every word."""


def reference_variants(counts, min_length=7, min_count=2, dominance=10):
    """Return sorted (word, form, root, n, n_near, form_n) tuples for the given word counts."""
    words = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(words))
    neighbours = {word: set() for word in words}
    for word in words:
        edits = {
            word[:i] + char + word[i + 1 :]
            for i in range(len(word))
            for char in (*alphabet, "")
        }
        for other in filter(words.__contains__, edits - {word}):
            neighbours[word].add(other)
            neighbours[other].add(word)
    best = {
        word: min(others, key=lambda other: (-words[other], other))
        for word, others in neighbours.items()
        if others
    }
    forms = {
        word: form
        for word, form in best.items()
        if words[form] >= dominance * words[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return sorted(
        (w, forms.get(w), find_root(w), n, len(neighbours[w]), words.get(forms.get(w)))
        for w, n in words.items()
    )
