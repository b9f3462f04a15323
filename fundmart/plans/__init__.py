"""Fund-domain jobs composed from the generic operators."""
