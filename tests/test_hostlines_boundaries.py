"""The collectors' extraction quirks on made-up host lines."""

import datetime as dt
import json

from logwarden.operators import hostlines as ops
from logwarden.operators.records import decode_events
from tests.helpers import lines


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_syslog_split_and_year(spark):
    r = one(ops.parse_syslog(lines(spark, [("syslog", "Feb  3 01:02:03 web1 sshd[7]: hello")])))
    assert (r.time_text, r.host, r.message) == ("Feb  3 01:02:03", "web1", "sshd[7]: hello")
    assert r.log_time == dt.datetime(2026, 2, 3, 1, 2, 3)
    jan = dt.datetime(2026, 1, 2, 0, 0, 0)
    df = lines(spark, [("10.0.0.1", "h", jan, "syslog", None, "Dec 31 23:59:59 h m")])
    assert one(ops.parse_syslog(df)).log_time == dt.datetime(2025, 12, 31, 23, 59, 59)
    bad = lines(spark, [("syslog", "Feb   3 01:02:03 web1 x"), ("syslog", "Feb 3 01:02:03 web1")])
    assert ops.parse_syslog(bad).count() == 0


def test_auth_failures(spark):
    df = lines(spark, [("auth", "sshd[7]: Failed password for root from 192.0.2.9 port 4022 ssh2"),
                       ("auth", "sshd[7]: Failed password for invalid user bob from 192.0.2.9 port 4022 ssh2")])
    got = sorted((r.user, r.source_ip, r.port) for r in ops.parse_auth_failures(df).collect())
    assert got == [("invalid", "192.0.2.9", 4022), ("root", "192.0.2.9", 4022)]


def test_auth_successes(spark):
    df = lines(spark, [("auth", "sshd[7]: Accepted password for ana from 192.0.2.9 port 4022 ssh2"),
                       ("auth", "sshd[7]: Accepted publickey for ana from 192.0.2.9 port 4022 ssh2")])
    r = one(ops.parse_auth_successes(df))
    assert (r.user, r.source_ip) == ("ana", "192.0.2.9")


def test_sudo_quirks(spark):
    df = lines(spark, [("auth", "sudo: ana : TTY=pts/0 ; USER=root ; COMMAND=/bin/ls -l"),
                       ("auth", "sudo:     ana : TTY=pts/0 ; COMMAND=/bin/id"),
                       ("auth", "sudo: pam_unix(sudo:session): session closed"),
                       ("auth", "sudo[9]: ana : TTY=pts/0 ; COMMAND=/bin/id")])
    got = sorted((r.user, r.command) for r in ops.parse_sudo_commands(df).collect())
    assert got == [("", "/bin/id"), ("ana", "/bin/ls -l"), ("pam_unix(sudo:session):", "")]


def test_processes(spark):
    df = lines(spark, [("ps", "root  1 0.5 0.1 10 20 ? Ss 10:00 0:01 /sbin/init   splash"),
                       ("ps", "USER PID %CPU %MEM VSZ RSS TTY STAT START TIME COMMAND"), ("ps", "   "),
                       ("ps", "x 2 abc 1")])
    got = sorted(ops.parse_processes(df).collect(), key=lambda r: r.pid)
    assert [(r.pid, r.cpu_p, r.command) for r in got] == [(1, 0.5, "/sbin/init splash"), (2, None, "")]


def test_sockets(spark):
    df = lines(spark, [("ss", 'tcp ESTAB 0 0 192.0.2.1:5000 192.0.2.9:22 users:(("ssh",pid=1,fd=3),("x",pid=2,fd=3))'),
                       ("ss", "tcp LISTEN 0 128 0.0.0.0:22 0.0.0.0:*"),
                       ("ss", "udp UNCONN 0 0 0.0.0.0:68 0.0.0.0:*")])
    c = one(ops.parse_connections(df))
    assert (c.remote_address, c.process, c.state) == ("192.0.2.9:22", "ssh", "established")
    p = one(ops.parse_listening_ports(df))
    assert (p.local_address, p.process) == ("0.0.0.0:22", "")


def test_disk_usage(spark):
    df = lines(spark, [("df", "/dev/sda1 20G 5.0G 15G 25% /mnt/my disk"), ("df", "tmpfs 1G 0 1G 0% /run"),
                       ("df", "Filesystem Size Used Avail Use% Mounted on")])
    r = one(ops.parse_disk_usage(df))
    assert (r.size, r.use_percent, r.mount) == ("20G", 25, "/mnt/my")


def test_memory(spark):
    snap = "MemTotal:       3000 kB\nMemFree:        500 kB\nMemAvailable:   1000 kB"
    df = lines(spark, [("meminfo", snap), ("meminfo", "MemTotal: 0 kB\nMemAvailable: 0 kB"),
                       ("meminfo", "MemTotal: 10 kB\nMemFree: 1 kB")])
    got = sorted(ops.parse_memory(df).collect(), key=lambda r: -(r.mem_total_kb or 0))
    assert (got[0].mem_used_kb, got[0].mem_used_percent) == (2000, 66)
    assert (got[1].mem_used_kb, got[1].mem_used_percent) == (None, None)
    assert (got[2].mem_used_kb, got[2].mem_used_percent) == (0, None)


def test_oversized_lines(spark):
    big = "x" * (512 * 1024) + "é"
    df = lines(spark, [("syslog", big), ("syslog", "x" * 1000)])
    assert one(ops.oversized_lines(df)).bytes == 512 * 1024 + 2


def test_resolve_user_option(spark):
    df = lines(spark, [("auth", "sshd[7]: Failed password for invalid user bob from 192.0.2.9 port 1 ssh2"),
                       ("auth", "sudo:     ana : TTY=pts/0 ; COMMAND=/bin/id"),
                       ("auth", "sudo[9]: ana : TTY=pts/0 ; COMMAND=/bin/ls"),
                       ("auth", "sudo: pam_unix(sudo:session): session closed")])
    assert one(ops.parse_auth_failures(df, resolve_user=True)).user == "bob"
    got = sorted((r.user or "-", r.command or "-") for r in ops.parse_sudo_commands(df, resolve_user=True).collect())
    assert got == [("-", "-"), ("ana", "/bin/id"), ("ana", "/bin/ls")]
