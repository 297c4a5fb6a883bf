"""Period-close jobs that store their results and can be rerun or resumed."""
