"""Structured Streaming: live operators over the topic, online cycle
labelling with state, exactly-once archiving, continuous refit and runners."""
