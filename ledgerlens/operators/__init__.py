"""DataFrame operators of the feature build, the key selection and the scoring stage."""
