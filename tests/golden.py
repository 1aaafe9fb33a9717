"""Small hand-made export files with known answers.

The lines are made up for the tests. They cover header lines, wrong field
counts, values over 64 bits, a UTC month boundary, a mixed-case address, an
empty address, a contract listed twice, an address under two scams, a tie and
a non-integer gas field.
"""

TRANSACTIONS = [
    "hdr,,,,,,to_address,value,f8,,,ts,,,",
    "t1,,,,,,0xa,10000000000000000001,1,,,1483228800,,,",
    "t2,,,,,,0xa,20000000000000000002,1,,,1483228799,,,",
    "t3,,,,,,0xb,5,1,,,1483228800,,,",
    "t4,,,,,,0xb,7,1,,,1514764800,,,",
    "t5,,,,,,0xA,100,1,,,1485907200,,,",
    "t6,,,,,,,3,1,,,1485907200,,,",
    "t7,,,,,,0xc,15,,,,1485907200,,,",
    "t8,,,,,,0xc,9,1,,,1485907200,,,",
    "t9,,,,,,0xa,1,1,,,n/a,,,",
    "t10,,,,,,0xa,1,1,,,1483228800,,",
    '"t11,x",,,,,,0xa,1,1,,,1483228800,,,',
    "t12,,,,,,0xa,1.5,,,,1483228800,,,",
]

#: A line with an integer gas field but a non-integer value: dropped by every job.
BAD_VALUE_GOOD_GAS = "t13,,,,,,0xa,1.5,1,,,1483228800,,,"

CONTRACTS = [
    "address,bytecode,,,,",
    "0xa,0x60,,,,",
    "0xb,0x60,,,,",
    "0xb,0x61,,,,",
    "0xc,0x60,,,,",
    "0xd,0x60,,,,",
    "0xA,0x60,,,",
]

BLOCKS = [
    "hdr,,,,sha3_uncles,logs_bloom,transactions_root,state_root,receipts_root,miner,,,size,,,,,,",
    "b1,,,,0xaa,0xaaaaaaaa,0xaa,0xaa,0xaa,0xm1,,,500,,,,,,",
    "b2,,,,0xbb,0xbbbbbbbb,0xbbbb,0xbb,,0xm2,,,700,,,,,,",
    "b3,,,,0xcc,0xcccccccc,0xcc,cc,0xcc,0xm1,,,300,,,,,,",
    "b4,,,,0xdd,0xdddddddd,0xdd,0xdd,0xdd,0xm2,,,n/a,,,,,,",
    "b5,,,,0xee,0xeeeeeeee,0xee,0xee,0xee,0xm2,,,900,,,,,",
]

SCAMS = [
    "id,,,,category,,address,",
    "1,,,,Scamming,,0xa,",
    "2,,,,Phishing,,0xb,",
    "3,,,,Fake ICO,,0xb,",
    "2,,,,Phishing,,0xc,",
    "4,,,,phishing,,0xA,",
    "5,,,,Scamming,,0xz,",
    "6,,,,Scamming,,0xa",
]
