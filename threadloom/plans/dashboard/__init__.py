"""Dashboard jobs: post ranking, topic search, trends and vocabulary maintenance."""
