"""Extract the main text of HTML pages, removing boilerplate: menus, ads, notices and comments.

Each page is parsed into a tree of blocks (:mod:`dom`). Gradient-boosted trees (:mod:`boosting`)
score every node from its features (:mod:`features`), and the scores are decoded into the most
likely labelling consistent with the tree (:mod:`main_text`). The default model is trained on
synthetic page layouts (:mod:`layouts`).
"""
