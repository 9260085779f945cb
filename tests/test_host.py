from tidewatch.operators import host as H

RAW = "_time double, host string, source string, sourcetype string, source_type string, audit_type string, win_event_type string, user string, cloud string, _raw string"


def raw(spark, rows):
    full = [(1750000000.5, "h1", src, st, None, None, None, None, None, text) for src, st, text in rows]
    return spark.createDataFrame(full, RAW)


def test_tags(spark):
    df = raw(spark, [
        ("/var/log/audit/audit.log", "linux_audit", "type=EXECVE msg=audit(1:2): argc=1"),
        ("/var/log/audit/audit.log", "linux_audit", "type=ADD_USER msg=x"),
        ("WinEventLog:Security", "WinEventLog", "LogName=Security\nEventCode=4723\n"),
        ("WinEventLog:Setup", "WinEventLog", "EventCode=1"),
        ("/var/log/auth.log", "linux_secure", "x"),
        ("/x", "other", "x"),
    ])
    got = [(r.source_type, r.audit_type, r.win_event_type) for r in H.tag_host_logs(df).collect()]
    assert got == [("auditd", "process", None), ("auditd", "account", None), ("windows_security", None, "account"),
                   ("win_events", None, "system"), ("auth", None, None), ("unknown", None, None)]


def test_redaction(spark):
    # made-up secrets for the test
    lines = [
        ("mysql --password=hunter2 db", "mysql --password=***REDACTED*** db"),
        ("ssh -p 22 a@b", "ssh -p ***REDACTED*** a@b"),
        ("curl -H 'Authorization: Bearer abc.def' x", "curl -H 'Authorization: Bearer ***REDACTED*** x"),
        ("export DB_SECRET_KEY=abc def", "export DB_SECRET_KEY=***REDACTED***"),
        ("psql postgres://app:pw1@db:5432/x", "psql postgres://app:***REDACTED***@db:5432/x"),
        ("echo " + "QUJD" * 12 + "== | base64 -d", "echo ***REDACTED_BASE64*** | base64 -d"),
    ]
    df = spark.createDataFrame([(a,) for a, _ in lines], "_raw string")
    out = [r._raw for r in H.redact_commands(df).collect()]
    assert out == [b for _, b in lines]


def test_windows_noise_and_trim(spark):
    privileges = "\n\t\t\t".join(H.ROUTINE_SYSTEM_PRIVILEGES)
    df = raw(spark, [
        ("WinEventLog:Security", "WinEventLog", "EventCode=4688\nSplunkUniversalForwarder\\bin\\x.exe"),
        ("WinEventLog:Security", "WinEventLog", f"EventCode=4703\nSecurity ID:\tNT AUTHORITY\\SYSTEM\n{privileges}"),
        ("WinEventLog:Security", "WinEventLog", "EventCode=4624\nok"),
        ("WinEventLog:System", "WinEventLog", "EventCode=4688\nSplunkUniversalForwarder"),
    ])
    kept = H.drop_windows_noise(df).collect()
    assert [r._raw.split("\n")[0] for r in kept] == ["EventCode=4624", "EventCode=4688"]
    text = "06/01/2025 01:02:03 AM\r\nLogName=Security\r\nEventCode=4688\r\nNew Process Name: a\r\n\r\nThis event is generated when x.\r\nmore\r\n\r\nProcess Command Line: secret\r\nrest"
    t = H.trim_windows_events(raw(spark, [("WinEventLog:Security", "WinEventLog", text)])).collect()[0]._raw
    assert t.startswith("LogName=Security") and "Process Command Line:" not in t and "This event" not in t
    assert len(t) <= len(text)
