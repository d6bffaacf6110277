"""Hand-labelled examples of personal data, for training the model that finds it.

Everything is made up: numbers, addresses and cards belong to nobody. Spans
are marked as ``{kind:text}``. Beside usual forms there are those that the
fixed patterns miss (no plus sign, other separators, two numbers side by
side), and look-alikes that are no personal data, such as dates, versions,
prices and order numbers.
"""

EXAMPLES = """
call {phone:(202) 555-0143} today or {phone:(415) 555-0199}, ask for Ann
her number is {phone:202-555-0117}. Another one: {phone:303-555-0182}
office {phone:202.555.0164} or {phone:617.555.0120} after lunch
phone {phone:1-202-555-0175} and free of charge {phone:1-800-555-0112}
dial {phone:(202)555-0108} or {phone:(312)555-0151} now
dial {phone:1 (202) 555-0136} or {phone:1 (617) 555-0190} from abroad
reach me at {phone:202 555 0129} or {phone:415 555 0173} please
local calls {phone:555-0143}, in the evening {phone:555-0187}
London {phone:020 7946 0958} and {phone:(020) 7946 0321} in the daytime
mobile {phone:07700 900123} or {phone:07700 900456} until six
Leeds {phone:0113 496 0752} or {phone:0161 496 0345} or {phone:0114 496 0218} and Cardiff {phone:(029) 2018 0311} by day
Berlin {phone:030/23125014} or {phone:030-23125099}, Hamburg {phone:040/66969123}
Munich {phone:(089) 99998123} or {phone:089/99998-45} and Cologne {phone:(0221) 4710123}
from abroad {phone:0049 30 23125014} or {phone:0044 20 79460958}
call {phone:+1 (202) 555-0143} or {phone:+1 202-555-0143} or {phone:+44 20 7946 0958} or {phone:+49 30 23125014}
call {phone:+1-202-555-0143} or {phone:+12025550143} or {phone:+33 1 99 00 12 34} or {phone:+1/202/555-0143}
seen {phone:+1 (202) 555-0143} {ip:198.51.100.23} and {phone:+1 (202) 555-0176} {ip:192.0.2.14}
seen {ip:203.0.113.77} {phone:+1 (202) 555-0191} and {phone:(202) 555-0143} {ip:192.0.2.7}
both {phone:+1 (202) 555-0143} {phone:+1 (303) 555-0182} and {phone:+1 (202) 555-0143} {card:4111111111111111}
both {phone:(202) 555-0143} {email:ann.12@mail3.example.com} and {email:bob7@example.org} {phone:(303) 555-0182}
cards {card:4111111111111111} {card:5555555555554444} and {card:4012888888881881} {card:4111111111111111} {card:5105105105105100}
card {card:4111111111111111} or {card:4111-1111-1111-1111} or {card:4111 1111 1111 1111} or {card:378282246310005}
card {card:4111.1111.1111.1111} or {card:5555.5555.5555.4444} or {card:4111/1111/1111/1111} or {card:3782.822463.10005}
card {card:4111111111111111} {ip:198.51.100.23} and {ip:198.51.100.23} {card:5555555555554444}
from {ip:192.0.2.1} or {ip:192.0.2.14} or {ip:198.51.100.7} or {ip:198.51.100.23} or {ip:203.0.113.200} or {ip:10.0.0.1}
hosts {ip:192-0-2-14} and {ip:198-51-100-23} and {ip:203-0-113-200} and {ip:2001:db8::1} and {ip:2001:db8::12}
write to {email:ann@example.com} or {email:ann.bell@example.com} or {email:ann.12@mail3.example.com} or {email:bob7@example.org}
write to {email:ann@mailhost} or {email:ann.bell@mailhost} or {email:ann@example..com} or {email:ann.bell@example,com}

on 2024-03-05 and 05.03.2024 and 5.3.2024 and 03/05/2024 and 3/5/24 and 2024/03/05 and 12.11.24
on 5 March 2024 at 10:22 or 9:05 or 10:22:31, from 9-17 or 10.30 or 2024-03-05 10:22:31 or 05.03.2024 10:22
years 1990-1995 and 2024/25 and 1990s and 21st and 3rd and 19th and 2nd and 1st
version 3 and 4.0 and 1.2.3 and v2 and v12 and v1.2 and v1.2.3 and 10.15.7 and 1.2.3.4.5 and 2.0.1-rc1
costs $5 or $12.50 or $1,234.56 or 1.234,56 or 1,234,567 or 12,500 or 99.95 or 50% or 12.5% or 3.14 or 0.001
numbers 7 and 12 and 345 and 6789 and 12345 and 123456 and 1234567 and 12345678 and 123456789 and 1234567890
codes 007 and 0815 and 0042 and 00123 and 001234 and 0012345, rooms 012 and 0123, area code 0221 or 030
numbers 12345678901 and 123456789012 and #1 and #123 and #12345 and No.7 and A4 and B12 and 3x and 10k and 24h
order 2024-001234 or 12-3456 or 4711/2024 or AB-1234 or AB-12345-X or INV-2024-0012 or 123-45-6789 or 12345-6789
order 4111111111111112 or 5555555555554445 or 1234567890123456 or 4111-1111-1111-1112 or 4111.1111.1111.1112
order 4111 1111 1111 1112 or 1234 5678 9012 3456 or 1234567890123 or 12345678901234567890
card {card:4111111111111111} 4111111111111112 and 4111111111111113 {card:5555555555554444} and {card:4012888888881881} 4012888888881882
order 4111111111111112 4111111111111113 or 2024 4711 or 12 345 or 1 234 567 or 10 000 or 250 000
book 978-3-16-148410-0 or 978-0-306-40615-7 or 0-306-40615-2 or 9780306406157, pages 12-15 and 120-135 and 7-9
table 1 2 3 4 5 6 7 8 9 10 11 12 and 10 20 30 40 50 and 120 340 560 780 910 and 1500 2300 4100 5200
table 12.5 13.1 14.7 15.2 and 1.5 2.5 3.5 and 100 200 300 and 2019 2020 2021 2022 and 12 345 678 12 340
no hosts: 300.400.500.600 and 999.1.1.1 and 1.2.3.999 and 256.256.1.1 and section 3.2.1 or 4.12
names @ann and @bob7 and @ and @example and 3@5 and x@ and @2024 and 5@$2
sizes 10x20 and 1920x1080 and 5-10 and 2:1 and 16:9 and 4/5 and 1/2 and 3-0 and 12-10 and 100m and 5kg and 20°C
token 9f8e7d6c5b4a39281706 and 0x7ffe12ab and a1b2c3d4-e5f6-7890-abcd-ef1234567890 and sha1:ab12cd34ef56
"""
