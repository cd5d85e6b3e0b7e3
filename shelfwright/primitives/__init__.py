"""Domain-agnostic distributed primitives that handle data skew from hot keys."""
