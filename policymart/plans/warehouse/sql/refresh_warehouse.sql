-- after reload: build_fact
SELECT * FROM reloaded_build_fact
