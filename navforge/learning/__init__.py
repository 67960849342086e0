"""Machine learning models. Fitting and scoring are separate steps, so a saved model can score later batches."""
