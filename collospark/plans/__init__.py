"""Jobs built from the operators: the end-to-end run, its restartable steps and the corpus reports."""
