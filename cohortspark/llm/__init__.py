"""Text corpus preprocessing for language model training. See `README.md` in this folder for the operators.

Throughout this package, words are delimited by ASCII whitespace (space, tab, line feed, vertical tab, form feed
and carriage return), and null text is treated as empty. The rest of the library does not import this package.
"""
