"""The stream runner and the stateful analytics built on it."""
