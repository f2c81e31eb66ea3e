"""Near-duplicate detection using SimHash, a binary trie self-join and connected components."""
