"""DataFrame operators. Each takes and returns a DataFrame and works on batch
and streaming input alike, except where a docstring says otherwise."""
