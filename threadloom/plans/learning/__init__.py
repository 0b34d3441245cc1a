"""Machine learning on text: thread similarity, clustering, topic modelling, and predictions for new posts."""
