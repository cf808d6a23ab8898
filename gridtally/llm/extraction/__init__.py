"""Main-text extraction: a bidirectional LSTM labels the leaf blocks of each page.

See Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model"
(2020).
"""
