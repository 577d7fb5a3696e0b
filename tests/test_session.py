from fleetscope.session import JIT_OPTIONS, session_conf


def test_session_conf_defaults_and_caller_settings():
    conf = session_conf(16, {"spark.executor.extraJavaOptions": "-Xss4m",
                             "spark.sql.adaptive.enabled": "false"})
    assert conf["spark.sql.shuffle.partitions"] == "16"
    assert conf["spark.sql.adaptive.enabled"] == "false"
    assert conf["spark.executor.extraJavaOptions"] == "-Xss4m"
    assert conf["spark.driver.extraJavaOptions"] == JIT_OPTIONS
    assert conf["spark.ui.enabled"] == "false"
    assert "spark.sql.shuffle.partitions" not in session_conf()
