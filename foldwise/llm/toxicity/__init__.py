"""Toxicity scoring with weak supervision (based on Ratner et al., 2017).

``voters`` defines lexicon and regex labelling functions, ``mining`` derives more lexicons from any
available labels, ``label_model`` combines the votes into soft labels, and ``classifier`` trains on them.
"""
