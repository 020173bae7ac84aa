"""The text model: word normalisation, TF-IDF, the classifier and its evaluation."""
