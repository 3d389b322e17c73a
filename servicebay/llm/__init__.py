"""Jobs that prepare a text corpus for training language models, each a function of DataFrames."""
