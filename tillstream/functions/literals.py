"""SQL literal helpers. Parsing one expression is much cheaper than making thousands of ``lit`` calls."""


def text_literal(text: str) -> str:
    """Return a hex-encoded SQL string literal, which needs no escaping regardless of the session's parser settings."""
    return f"string(X'{text.encode().hex()}')"
