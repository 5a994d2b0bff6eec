"""Text preprocessing operators for language model training, and ``jobs`` that run them on tables.

Each operator takes a DataFrame with a ``text`` column. Unless documented otherwise:

- all input rows and columns are preserved, and the output columns are appended;
- an output column replaces any input column with the same name;
- null text is treated as empty, and invalid UTF-8 bytes are replaced with U+FFFD;
- text is never truncated, regardless of length;
- duplicate rows are kept and get identical results, and empty input produces empty output;
- offsets are zero-based and measured in code points, and end offsets are exclusive.
"""
